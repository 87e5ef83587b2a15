"""Benchmark items inside documents, edited copies included.

Edit distance over words is turned into Hamming distance by the CGK random walk: a random
bit for each step and word decides whether the walk moves on to the next word, so two
sequences with few edits soon walk side by side again and agree in most steps. Sampling steps
of the walk gives keys that close sequences share. Each item, and each window of a document
that starts where an item could, is walked as often as the target recall asks; windows that share a key with an
item are compared with it exactly.

Windows are walked only where enough neighbouring word pairs occur in some item: an item with
``e`` edits keeps all but ``2 * e`` of its pairs, so this leaves no true copy out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.llm.common import flat_text, passes
from textfold.llm.windows import mix, word_values, words
from textfold.sources.tables import table

# Edits (words added, removed or changed) per word of an item that still count as a copy.
EDIT_SHARE = 0.2
# Share of the copies with as many edits as allowed that the search is to find.
TARGET_RECALL = 0.98
# Steps sampled from a walk for one key, and the share of steps that such a copy's walk has in common with its item's.
SAMPLED, COMMON_STEPS = 2, 0.39
# Items that are looked for in one pass over the documents.
ITEMS_PER_PASS = 20_000
_PAIR_BITS = 22
_NORMAL = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)],
                   np.uint8)


def _words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation, and the texts' edges among them."""
    plain = _NORMAL[data]
    starts, ends = words(plain, edges)
    return word_values(plain, starts, ends), np.searchsorted(starts, edges)


def _pairs(values: np.ndarray) -> np.ndarray:
    return (mix(values[:-1] * np.uint64(3) + values[1:]) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def edit_distance(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and any run of words in ``text``, with the run's start and end.

    Returns ``most + 1`` as the distance when there is no run within ``most`` edits.
    """
    n = len(text)
    steps = np.arange(n + 1)
    row, origin = np.zeros(n + 1, np.int64), steps.copy()
    for i, word in enumerate(item, 1):
        change, drop = row[:-1] + (text != word), row + 1
        best, start = drop.copy(), origin.copy()
        better = change < best[1:]
        best[1:][better], start[1:][better] = change[better], origin[:-1][better]
        # Words added in the text: the smallest value before, plus the way from there.
        ahead = (best - steps) * (n + 1) + steps
        source = np.minimum.accumulate(ahead) % (n + 1)
        row, origin = best[source] + steps - source, start[source]
        if row.min() > most:
            return most + 1, 0, 0
    end = int(row.argmin())
    return int(row[end]), int(origin[end]), end


def repeats_for(recall: float) -> int:
    """Independent walks after which a copy and its item have shared a key with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - COMMON_STEPS ** SAMPLED))


class ItemIndex:
    """Walk keys, word pairs and words of a bounded number of benchmark items."""

    def __init__(self, texts: list[str], edit_share: float = EDIT_SHARE, recall: float = TARGET_RECALL, seed: int = 7):
        self.edit_share, self.repeats = edit_share, repeats_for(recall)
        repeats = self.repeats
        raw = pa.array(texts, pa.string())
        values, edges = _words(*flat_text(raw))
        self.items = [values[a:b] for a, b in zip(edges[:-1], edges[1:])]
        self.pairs = [_pairs(item) for item in self.items]
        self.there = np.zeros(1 << _PAIR_BITS, bool)
        self.first = np.sort(np.unique(values))
        self.sizes: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            if len(item):
                # Items within a quarter of each other's length share windows and sampled steps.
                self.sizes.setdefault(int(np.log(len(item)) / np.log(1.25)), []).append(i)
                if len(item) > 1:
                    self.there[_pairs(item)] = True
        random = np.random.default_rng(seed)
        self.salts = random.integers(1, 1 << 63, (repeats, 2), np.uint64)
        self.classes = []
        for members in self.sizes.values():
            least = min(len(self.items[i]) for i in members)
            most = max(len(self.items[i]) for i in members)
            steps = np.sort(random.integers(0, max(1, int(1.6 * least)), (repeats, SAMPLED)), axis=1)
            joined = np.concatenate([np.append(self.items[i], np.zeros(1, np.uint64)) for i in members])
            starts = np.cumsum([0] + [len(self.items[i]) + 1 for i in members[:-1]])
            keys = [self._walk(joined, starts, steps[r], r) for r in range(repeats)]
            orders = [np.argsort(k, kind="stable") for k in keys]
            pairs = min((len(self.items[i]) - 1 - 2 * self.edits(i)) for i in members)
            self.classes.append((np.array(members), steps, [k[o] for k, o in zip(keys, orders)], orders, most, pairs))

    def edits(self, i: int) -> int:
        return int(self.edit_share * len(self.items[i]))

    def _walk(self, values: np.ndarray, starts: np.ndarray, steps: np.ndarray, repeat: int) -> np.ndarray:
        """A key for the walk from each start: the words at the sampled steps."""
        at, key, n_steps = starts.copy(), np.zeros(len(starts), np.uint64), int(steps[-1]) + 1
        values = np.concatenate([values, np.zeros(n_steps, np.uint64)])
        # The highest bit of a word's product with the step's odd number tells whether the walk moves on.
        moves = mix(np.arange(1, n_steps + 1, dtype=np.uint64) * self.salts[repeat, 0]) | np.uint64(1)
        for step in range(n_steps):
            here = values[at]
            for _ in range(int((steps == step).sum())):
                key = mix(key * self.salts[repeat, 1] + here + np.uint64(step))
            at += (here * moves[step] >> np.uint64(63)).view(np.int64)
        return key

    def find(self, values: np.ndarray, edges: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Copies of items in texts: text, item, start and end word in the text, and edits; the closest of each."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        if not len(values):
            return []
        near_pairs = _pairs(values)
        hits = np.concatenate([[0], np.cumsum(np.append(self.there[near_pairs], False))])
        seen = np.zeros(1 << _PAIR_BITS, bool)
        n = len(values)
        for members, steps, keys, orders, most, pairs in self.classes:
            slack = int(self.edit_share * most)
            reach = np.minimum(np.arange(n) + most + slack, n)
            starts = np.flatnonzero(hits[reach] - hits[:n] >= max(pairs, 0))
            if pairs <= 0:
                # Items of a few words allow no edits; their own words are the only way in.
                starts = starts[np.isin(values[starts], self.first)]
            if not len(starts):
                continue
            texts = np.searchsorted(edges, starts, "right") - 1
            tried: set[tuple[int, int, int]] = set()
            for r in range(self.repeats):
                key = self._walk(values, starts, steps[r], r)
                low, high = np.searchsorted(keys[r], key, "left"), np.searchsorted(keys[r], key, "right")
                for k in np.flatnonzero(high > low):
                    text, start = int(texts[k]), int(starts[k])
                    for member in members[orders[r][low[k]:high[k]]]:
                        i = int(member)
                        before = found.get((text, i))
                        # Windows of one neighbourhood lead to the same run of words.
                        near = (text, i, start // max(1, slack))
                        if near in tried or before and before[2] == 0:
                            continue
                        tried.add(near)
                        edits, item = self.edits(i), self.items[i]
                        a = max(int(edges[text]), start - slack - edits)
                        b = min(int(edges[text + 1]), start + slack + len(item) + edits)
                        # A chance partner shares too few pairs of this very item.
                        window = near_pairs[a:b - 1]
                        seen[window] = True
                        shared = int(seen[self.pairs[i]].sum())
                        seen[window] = False
                        if shared < len(item) - 1 - 2 * edits:
                            continue
                        distance, first, end = edit_distance(item, values[a:b], edits)
                        if distance <= edits and (before is None or distance < before[2]):
                            found[text, i] = (a + first - int(edges[text]), a + end - int(edges[text]), distance)
        return [(text, i, *place) for (text, i), place in sorted(found.items())]


def find_items(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE, recall: float = TARGET_RECALL) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with up to ``edit_share`` edits per word.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns one row
    per document row and item: ``doc_id``, ``item_id``, ``start_word``, ``end_word`` and ``edits`` of
    the closest copy. Exact copies are always found, and the most edited ones with the probability ``recall``. Items without words are never found; null texts are empty; repeated
    rows are searched like any other; other columns are not read, and if either table is empty there are no
    rows. Items are split into passes of about ``ITEMS_PER_PASS``,
    which bounds what travels to the tasks.
    """
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((docs, "doc_id"), (items, "item_id"))]
    items = items.select("item_id", "text").dropna(subset=["text"]).distinct()
    rounds = max(1, -(-items.count() // ITEMS_PER_PASS))
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    item_type = pa.int64() if kinds[1] == "bigint" else None

    def search(part: list):
        def run(batches):
            index = ItemIndex([row["text"] for row in part], edit_share, recall)
            ids = pa.array([row["item_id"] for row in part], item_type)
            for batch in batches:
                data, edges = flat_text(batch.column(1))
                for i, j in passes(edges):
                    found = index.find(*_words(data[edges[i]:edges[j]], edges[i:j + 1] - edges[i]))
                    if found:
                        text, item, *place = (np.array(c, np.int64) for c in zip(*found))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(text + i)), ids.take(pa.array(item)), *map(pa.array, place)],
                            names=["doc_id", "item_id", "start_word", "end_word", "edits"])

        return texts.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, start_word bigint, end_word bigint, edits bigint")

    found = None
    for r in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == r).collect()
        found = search(part) if found is None else found.union(search(part))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, where, and with how many edits."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay, and so do rows with a null id."""
    leaked = find_items(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
