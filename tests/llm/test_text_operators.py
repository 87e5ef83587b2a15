import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_dir
from made_up_corpus import corpus, docs, no_docs
from textfold.llm import decontamination, html_text, licenses, personal_data, quality
from textfold.llm.common import flat_text
from textfold.sources.tables import table

FIXTURES = (corpus, docs, no_docs)


def test_license_places_and_labels(spark, docs, no_docs):
    # Made-up texts around well-known license phrases.
    texts = ["Licensed under the Apache License, Version 2.0.", "See CC-BY\n4.0; cc by!", "The MIT licence? No: MIT\tLicense mit license",
             "gnu general public licensee", "submit license", None, "", "a " * 50_000 + "GNU General Public License"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(rows).collect()}
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) for i in range(8)] == [
        (8, 1, 3, 3, ["apache"]), (7, 2, 1, 5, ["cc-by"]), (8, 2, 4, 6, ["mit"]), (4, 0, None, None, []), (2, 0, None, None, []),
        (0, 0, None, None, []), (0, 0, None, None, []), (50_004, 1, 50_000, 50_000, ["gpl"])]
    assert got[0].labels == ["apache", "apache-2.0"] and got[0].score == 0.98
    assert [(p.label, p.start, p.end) for p in got[0].places] == [("apache-2.0", 0, 8)]
    assert got[3].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(no_docs).count() == 0
    assert len(licenses.signature_rules()) > 200


@pytest.mark.parametrize("text, labels", [
    ("// SPDX-License-Identifier: MIT", {"mit"}), ("SPDX-License-Identifier: ISC", {"isc"}), ("SPDX-License-Identifier: Zlib", {"zlib"}),
    ("SPDX-License-Identifier: MPL-2.0", {"mpl-2.0"}), ("SPDX-License-Identifier: EPL-2.0", {"epl-2.0"}),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC", {"mit", "apache-2.0", "isc"}), ("die License mit Anhang", set()),
    ("GNU Library General Public License", {"lgpl"}), ("GNU Library General Public License, version 2", {"lgpl-2.0"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", {"isc"}),
    ("In no event will the authors be held liable for any damages arising from the use of this software.", {"zlib"}),
    ("Licensed under the GPL", {"gpl"}), ("This tool is MIT licensed.", {"mit"}), ("Apache-licensed", {"apache"}),
    ("licensed under the Elastic License", {"elastic"}), ("an elastic license to print money", set()),
    ("Perl is available under the Artistic License", {"artistic"}), ("the director took artistic license", set())])
def test_licenses_known_by_identifier_or_sentence(text, labels):
    rules = licenses.signature_rules()
    normal = " ".join(text.encode().translate(licenses._NORMAL).decode().split())
    assert {rule.label for *_, rule in licenses.detections(normal, rules, sorted({r.keyword for r in rules}))} == labels


def _luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def test_personal_data_matches_plain_patterns(spark):
    # Random strings of made-up addresses and numbers.
    rng = random.Random(9)
    bits = ["a", "b.c", "@", ".", "-", "+", "_", "é", "🙂", " ", "1", "22", "4111 1111 1111 1111", "1.2.3.4", "256", "007",
            "x@y.z", "+1 (555) 010-9999", "(", "9", "\n", "foo@bar.com", "%"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(1500)] + [None, "a" * 200_000, "1" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(rows).collect():
        want = sorted((m.start(), i, m.end()) for i, (_, pattern, ok) in enumerate(PLAIN)
                      for m in re.finditer(pattern, row.text or "") if len(row.text) < 1000 and ok(m.group()))
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind < personal_data.BASIC_KINDS] == want, row.text


def test_checksums_context_and_masking(spark):
    # Made-up accounts and keys; the first IBAN is the standard's own example.
    texts = ["iban GB82 WEST 1234 5698 7654 32.", "GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789",
             'token = "0123456789abcdef0123456789abcdef"', "write to a.b@c.org or +1 555 010 9999", None]
    rows = spark.createDataFrame([(t, t and len(t)) for t in texts], "text string, n_chars long")
    got = [(r.text, r.n_chars) for r in personal_data.masked_documents(spark, rows, "").collect()]
    want = ["iban [IBAN].", texts[1], "ssn [SSN]", texts[3], 'token = "[SECRET]"', "write to [EMAIL] or [PHONE]", None]
    assert got == [(t, t and len(t)) for t in want]


def test_accounts_end_where_their_country_says(spark):
    # Examples from the standard's registry with made-up words after them.
    accounts = ["DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "MT84MALT011000012345MTLCAST001S"]
    after = ["", " BIC COBADEFFXXX", " A", " 7 items", " GB82 WEST 1234 5698 7654 32"]
    rows = spark.createDataFrame([(f"pay {a}{b}", f"pay [IBAN]{b[:1] + '[IBAN]' if 'GB82' in b else b}") for a in accounts for b in after],
                                 "text string, want string")
    assert all(r.text == r.want for r in personal_data.mask_personal_data(rows).collect())


def test_texts_with_very_many_findings(spark):
    # Made-up addresses, enough of them that copying a growing list would take minutes.
    text = " ".join(f"u{i}@example.org" for i in range(60_000))
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert [(s.start, s.end) for s in row.spans] == [m.span() for m in re.finditer("[^ ]+", text)]


def test_personal_data_report(spark, no_docs):
    found = personal_data.document_personal_data(spark, data_dir("sf0.001"))
    for row in found.collect():
        basic = [s for s in row.spans.split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert hashlib.sha256(",".join(basic).encode()).hexdigest() == row.base_sha256
    assert personal_data.find_personal_data(no_docs).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, and we tell you so at some length to be safe.</div>
<article><header><h1>Title &amp; more</h1></header><p class=x>One
  two<br>three &lt;b&gt;.<p>Four <a href=x>link</a>.<div class="ad-slot">Buy this now</div><script>var x = "<p>no</p>";</script></article>
<section id="comments"><p>A long comment with quite a lot of words in it that goes on and on for a while.</p></section>
<form><p>Subscribe</form><footer>&copy; x</footer>"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<article><p>" + "word " * 60_000, "old"),
            (5, "<!-- never closed <article><p>x</p></article>", "old"), (1, PAGE, "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = html_text.extract_text(pages)
    assert got.columns == ["page_id", "text"]
    texts = sorted((r.page_id, r.text) for r in got.collect())
    article = "Title & more\nOne two three <b>.\nFour link."
    assert texts == [(1, article), (1, article), (2, ""), (3, ""), (4, ("word " * 60_000).strip()), (5, "")]


ARTICLE = "<h1>A title</h1><p>" + "One long paragraph of the story. " * 8 + "</p><p>" + "Another one, just as long. " * 8 + "</p>"
SIDE = ("<aside class=sidebar><p>About the author, in a few words.</p></aside>"
        "<section id=comments><article><p>" + "A reader's long answer. " * 60 + "</p></article></section>")


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap"><main class="content">', "</main>"), ('<div class="has-sidebar">', ""),
    ('<div class="post no-comments"><article>', "</article>"), ('<form id="aspnetForm" action="/"><div>', "</div>"),
    ('<div class="sidebar-layout"><article>', "</article>"), ('<div class="page-comments-wrap"><article>', "</article>")])
@pytest.mark.parametrize("side", ["", SIDE])
def test_articles_in_layout_containers_named_like_side_text(start, end, side):
    tree = html_text.train_tree(html_text.LABELLED_BLOCKS)
    menu = "<nav><a href=/>Home</a></nav>"
    text = html_text.main_text(f"<html><body>{menu}{start}{ARTICLE}{end}{side}", tree)
    assert text == "A title\n" + ("One long paragraph of the story. " * 8).strip() + "\n" + ("Another one, just as long. " * 8).strip()


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><meta charset=utf-8><style>p{}</style><body>", "<head><title>T</title><script>var a = '<p>';</script>",
    "<head><title>T</title></head><body><svg><path d=x>", "<head><title>T</title></head><body><svg><title>Icon</title><text>no</text></svg>",
    "<body><object data=x>", "<title-bar></title-bar>"])
def test_tags_left_open_do_not_take_the_article(start):
    tree = html_text.train_tree(html_text.LABELLED_BLOCKS)
    assert html_text.main_text(f"{start}<article>{ARTICLE}</article>", tree).startswith("A title\nOne long paragraph")
    assert html_text.main_text(f"<head><title>T<body><article>{ARTICLE}</article>", tree) == ""


@pytest.mark.parametrize("name", ["share-price", "social-history", "menu-prices", "reviews-of-evidence", "notice-period"])
def test_names_alone_do_not_drop_article_parts(name):
    tree = html_text.train_tree(html_text.LABELLED_BLOCKS)
    part = f"<div class={name}><p>It fell to 20 euros.</p></div>"
    assert "It fell to 20 euros." in html_text.main_text(f"<nav><a href=/>Home</a></nav><article>{ARTICLE}{part}{ARTICLE}</article>", tree)
    links = "<div class=share-links><a href=x>Send</a> <a href=y>Print</a></div><div class=ad-slot><p>Buy this now, it is cheap.</p></div>"
    assert html_text.main_text(f"<article>{ARTICLE}{links}</article>", tree) == html_text.main_text(f"<article>{ARTICLE}</article>", tree)


@pytest.mark.parametrize("page, text", [
    ("<article><p title=it's>one</p><p>two</p></article>", "one\ntwo"), ("<p a='>'>one</p><p b = \"x>y\">two", "one\ntwo"),
    ("<h1>A title</h1><p>One short paragraph.</p>", "A title\nOne short paragraph."), ("just text &amp; no tags", "just text & no tags"),
    ("word", "word")])
def test_short_pages_and_awkward_attributes(page, text):
    assert html_text.main_text(page, html_text.train_tree(html_text.LABELLED_BLOCKS)) == text


def test_columns_of_pages_keep_their_names(spark):
    pages = spark.createDataFrame([(5, "<p>x</p>", 1)], "_page long, html string, page int")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(5, 1, "x")]


def test_tree_learns_its_table():
    tree = html_text.train_tree(html_text.LABELLED_BLOCKS)
    assert all(html_text.is_main(tree, tuple(row[:-1])) == bool(row[-1]) for row in html_text.LABELLED_BLOCKS)


def test_edited_items_are_found_and_others_left(spark):
    rng = random.Random(4)
    items = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randint(15, 60))) for _ in range(40)] + ["", None, "..."]
    rows, planted = [], {}
    for i in range(300):
        text = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(0, 200))]
        if i % 2:
            item = rng.randrange(40)
            own = items[item].upper().split()
            for _ in range(rng.randint(0, len(own) // 5)):
                at = rng.randrange(len(own))
                own[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"]])
            text[len(text) // 2:len(text) // 2] = own
            planted[i] = item
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows + [(None, items[0]), (400, None), (401, "")], "doc_id long, text string")
    got = decontamination.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found - {(None, 0)} <= set(planted.items()) and (None, 0) in found
    assert len(found) - 1 >= 0.95 * len(planted)


@pytest.mark.parametrize("kind", ["removed", "added", "changed"])
def test_recall_at_the_largest_number_of_edits(kind):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(3000)}" for _ in range(50)] for _ in range(150)]
    index, hits = decontamination.ItemIndex([" ".join(item) for item in items]), 0
    for i, item in enumerate(items):
        own = item.copy()
        for at in sorted(rng.sample(range(50), 10), reverse=True):
            own[at:at + (kind != "added")] = [] if kind == "removed" else [f"new{rng.randrange(9999)}"]
        around = [f"w{rng.randrange(3000)}" for _ in range(120)]
        data, edges = flat_text(pa.array([" ".join(around[:60] + own + around[60:])]))
        hits += i in [found[1] for found in index.find(*decontamination._words(data, edges))]
    assert hits >= 0.95 * len(items)


def test_edit_distance_of_the_closest_run():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rng = np.random.default_rng(6)
    for _ in range(300):
        item, text = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 20))
        distance, start, end = decontamination.edit_distance(item, text, 20)
        assert distance == plain(item.tolist(), text.tolist())
        # The run that is named really is that close.
        assert plain(item.tolist(), text[start:end].tolist()) == distance


def test_quality_on_held_out_documents(spark):
    docs, labels = table(spark, data_dir("sf0.1"), "documents"), table(spark, data_dir("sf0.1"), "labels")
    known, held_out = labels.where("pmod(hash(doc_id), 4) > 0"), labels.where("pmod(hash(doc_id), 4) = 0")
    found = quality.classify(docs, known)
    right = found.join(held_out.selectExpr("doc_id", "quality = 1 AND toxic = 0 AS fine"), "doc_id").selectExpr(
        "avg(double(keep = fine))", "avg(IF(fine, double(keep), NULL))").first()
    assert right[0] > 0.95 and right[1] > 0.98


def test_site_counts_for_texts_without_evidence(spark):
    # Made-up sites: one holds mostly junk, the other none; each also has empty texts.
    rows = [(i, "cheap junk offer" if i % 2 and i % 20 != 1 else "calm plain prose", "bad" if i % 2 else "good", "en") for i in range(2000)]
    rows += [(5000, "", "bad", "en"), (5001, None, "good", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int("junk" not in t), 0) for i, t, *_ in rows[:600]], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.classify(docs, labels).collect()}
    assert found[5000].poor > found[5001].poor
    assert found[2].keep and not found[3].keep


def test_quality_of_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = quality.classify(docs, labels)
    assert found.count() == found.where("keep").count() == docs.count()
    assert quality.classify(no_docs, labels).count() == 0


def test_flat_text_of_slices():
    data, edges = flat_text(pa.array(["ab", None, "é", ""]).slice(1))
    assert data.tobytes() == "é".encode() and edges.tolist() == [0, 0, 2, 2]
