"""License statements in documents, by ordered signature rules.

Texts are reduced to lower-case words, so line breaks and punctuation don't matter. Licenses
are known by sentences of their own texts, by short identifiers where a license is declared,
and by name; the wording around a name tells how sure the statement is. A rule runs only where
its keyword occurs, which every text that the rule matches contains. Rules have an order: a detection is dropped when it lies within one of an earlier
rule, so "licensed under the apache license version 2 0" counts once, as a grant of that version.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.sources.tables import table

# Phrases that are always reported, with their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, keyword, and how the license is named in lower-case words. Narrow names stand before wide ones.
NAMES = [
    ("agpl-3.0", "affero", r"gnu affero general public licen[sc]e (?:version|v) ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("lgpl-2.1", "general public", r"gnu (?:lesser|library) general public licen[sc]e (?:version|v) ?2 1"),
    ("lgpl-3.0", "general public", r"gnu lesser general public licen[sc]e (?:version|v) ?3(?: 0)?"),
    ("lgpl-2.0", "library general public", r"(?:gnu )?library general public licen[sc]e (?:version|v) ?2(?: 0)?"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e (?:version|v) ?3(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e (?:version|v) ?2(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: licen[sc]ed?)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e (?:version |v)?2 0"),
    ("apache-2.0", "apache", r"apache 2 0"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e (?:version |v)?1 1"),
    ("apache", "apache", r"apache(?: software)? licen[sc]ed?"),
    ("mit", "mit", r"mit(?: x11| expat)? licen[sc]ed?"),
    ("mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]ed?"),
    ("bsd", "redistribution and use in source", r"redistribution and use in source and binary forms with or without modification"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e (?:version |v ?)?2 0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e (?:version |v ?)?2 0"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("cddl", "common development", r"common development and distribution licen[sc]e"),
    ("eupl", "european union", r"european union public licen[sc]e"),
    # Of an everyday phrase, only what names the license.
    ("artistic", "artistic", r"(?:(?:perl|the) artistic licen[sc]e|artistic licen[sc]e (?:version |v ?)?[12] 0)"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e"),
    ("psf", "python software", r"python software foundation licen[sc]e"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e"),
    ("odbl", "open database", r"open database licen[sc]e"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc0", "creative commons", r"creative commons zero"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc", "creative commons", r"creative commons(?: licen[sc]e)?"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("afl", "academic free", r"academic free licen[sc]e"),
    ("osl", "open software", r"open software licen[sc]e"),
    ("ecl", "educational community", r"educational community licen[sc]e"),
    ("cpl", "common public", r"common public licen[sc]e"),
    ("ipl", "ibm public", r"ibm public licen[sc]e"),
    ("lppl", "latex project", r"latex project public licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e"),
    ("cecill", "cecill", r"cecill(?: [12] [01])?"),
    ("busl", "business source", r"business source licen[sc]e"),
    ("sspl", "server side public", r"server side public licen[sc]e"),
    ("elastic", "elastic", r"(?:the elastic licen[sc]e|elastic licen[sc]e (?:(?:version |v ?)?2 0|agreement))"),
    ("upl", "universal permissive", r"universal permissive licen[sc]e"),
    ("mulanpsl", "mulan", r"mulan permissive software licen[sc]e"),
    ("public-domain", "public domain", r"public domain"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
]

# Label, keyword, and a sentence that only this license's text or notice has.
SENTENCES = [
    ("ofl", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("boost", "person or organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ncsa", "to deal with the software", r"to deal with the software without restriction"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use copy modify", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("postgresql", "without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "held liable for any damages", r"in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "to endorse or promote products", r"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote products"),
    ("apache-2.0", "unless required by applicable law", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("artistic", "the intent of this document", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("cc0", "waives", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
]

# Label, keyword and short identifier, as in declarations like "SPDX-License-Identifier: MIT".
IDENTIFIERS = [
    ("mit", "mit", "mit"), ("mit-0", "mit 0", "mit 0"), ("isc", "isc", "isc"), ("zlib", "zlib", "zlib"), ("0bsd", "0bsd", "0bsd"),
    ("mpl-2.0", "mpl 2 0", "mpl 2 0"), ("mpl", "mpl 1", "mpl 1 [01]"), ("epl-2.0", "epl 2 0", "epl 2 0"), ("epl", "epl 1 0", "epl 1 0"),
    ("apache-2.0", "apache 2 0", "apache 2 0"), ("apache-1.1", "apache 1 1", "apache 1 1"),
    ("agpl-3.0", "agpl 3 0", "agpl 3 0(?: only| or later)?"), ("lgpl-2.0", "lgpl 2 0", "lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "lgpl 2 1", "lgpl 2 1(?: only| or later)?"), ("lgpl-3.0", "lgpl 3 0", "lgpl 3 0(?: only| or later)?"),
    ("gpl-2.0", "gpl 2 0", "gpl 2 0(?: only| or later)?"), ("gpl-3.0", "gpl 3 0", "gpl 3 0(?: only| or later)?"),
    ("bsd-2-clause", "bsd 2 clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause", "bsd 3 clause"), ("bsd-4-clause", "bsd 4 clause", "bsd 4 clause"),
    ("boost", "bsl 1 0", "bsl 1 0"), ("busl", "busl 1 1", "busl 1 1"), ("cddl", "cddl 1", "cddl 1 [01]"), ("eupl", "eupl 1", "eupl 1 [012]"),
    ("artistic", "artistic", "artistic [12] 0"), ("psf", "psf 2 0", "psf 2 0"), ("psf", "python 2 0", "python 2 0"), ("ofl", "ofl 1", "ofl 1 [01]"),
    ("odbl", "odbl 1 0", "odbl 1 0"), ("afl", "afl", "afl [123] [012]"), ("osl", "osl", "osl [123] [01]"), ("ecl", "ecl", "ecl [12] 0"),
    ("cpl", "cpl 1 0", "cpl 1 0"), ("ipl", "ipl 1 0", "ipl 1 0"), ("lppl", "lppl 1", "lppl 1 [0-3][ac]?"), ("php", "php 3", "php 3 01?"),
    ("ms-pl", "ms pl", "ms pl"), ("ms-rl", "ms rl", "ms rl"), ("ncsa", "ncsa", "ncsa"), ("postgresql", "postgresql", "postgresql"),
    ("x11", "x11", "x11"), ("openssl", "openssl", "openssl"), ("sspl", "sspl 1 0", "sspl 1 0"), ("elastic", "elastic 2 0", "elastic 2 0"),
    ("upl", "upl 1 0", "upl 1 0"), ("mulanpsl", "mulanpsl", "mulanpsl [12] 0"), ("gfdl", "gfdl 1", "gfdl 1 [123](?: only| or later)?"),
    ("unlicense", "unlicense", "unlicense"), ("wtfpl", "wtfpl", "wtfpl"), ("cc0", "cc0 1 0", "cc0 1 0"),
]
_ANY_IDENTIFIER = "|".join(sorted((i for *_, i in IDENTIFIERS), key=len, reverse=True))
# "mit" alone is also a German word, so a declaration has to say more than "license"; several identifiers are joined by "or" and "and".
_DECLARED = rf"licen[sc]e (?:identifier|expression|id|name|type|is) (?:(?:{_ANY_IDENTIFIER}) (?:or|and) )*({{}})"

# Wordings around a name, strongest first, and how sure each makes the detection.
WORDINGS = [
    (r"(?:is |are |been )?(?:dual |double )?(?:licen[sc]ed|released|distributed|published|available|provided) (?:to you )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?{}", 0.98),
    (r"(?:redistribute|modify|use|copy) (?:it|this \w+) under the terms of (?:the )?{}", 0.97),
    (r"(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    (r"(?:spdx )?licen[sc]e(?: identifier| name| type)? (?:is )?{}", 0.9),
    (r"(?:dedicated to|placed in|released into) the {}", 0.9),
    (r"(?:see|read) (?:the )?{}", 0.7),
    (r"{}", 0.6),
]
# Sureness where only a base phrase was found.
_BASE_SCORE = 0.5
# Bytes of normal text: letters and digits in lower case, all else a space; bytes beyond ASCII stay.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    sureness: float


def signature_rules() -> list[Rule]:
    """Sentences and identifiers, then every name in every wording: the strongest wordings first, narrow names before wide ones."""
    own = [(label, keyword, sentence, 0.95) for label, keyword, sentence in SENTENCES]
    own += [(label, keyword, _DECLARED.format(identifier), 0.98) for label, keyword, identifier in IDENTIFIERS]
    return [Rule(label, keyword, re.compile(rf"(?<!\S){pattern}(?!\S)"), sureness) for label, keyword, pattern, sureness in own] + [
            Rule(label, keyword, re.compile(rf"(?<!\S){wording.format(f'(?:{name})')}(?!\S)"), sureness)
            for wording, sureness in WORDINGS for label, keyword, name in NAMES]


def detections(normal: str, rules: list[Rule], keywords: list[str]) -> list[tuple[int, int, Rule]]:
    """Places in a normal text that a rule matches and no earlier rule's place contains."""
    there = {k for k in keywords if k in normal}
    kept: list[tuple[int, int, Rule]] = []
    if there:
        for rule in rules:
            if rule.keyword in there:
                # Of a declaration, the place is the identifier's.
                found = [m.span(m.lastindex or 0) for m in rule.pattern.finditer(normal)]
                if found:
                    kept = _merge(kept, found, rule)
    return kept


def _merge(kept: list, found: list[tuple[int, int]], rule: Rule) -> list:
    """Add the places that none of ``kept`` contains; both lists are in order of start."""
    out, i, reach = [], 0, -1
    for start, end in found:
        while i < len(kept) and kept[i][0] <= start:
            out.append(kept[i])
            reach = max(reach, kept[i][1])
            i += 1
        if reach < end:
            out.append((start, end, rule))
    return out + kept[i:]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements of every row.

    Returns ``id_col``, ``n_words``, ``n_base``, ``first_word`` and ``last_word`` (number of
    base phrases, and the first words, from 0, of the first and last), ``base_labels``,
    ``labels`` (distinct, sorted), ``score`` (sureness of the surest statement, 0 without
    any) and ``places`` (label, start and end word of each statement). A null text counts
    as empty; repeated rows and null ids are kept; other columns are not read.
    """
    place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()),
             pa.float64(), pa.list_(place)]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"]

    def run(batches):
        rules = signature_rules()
        keywords = sorted({r.keyword for r in rules})
        base = [(f" {phrase} ".encode(), label) for phrase, label in BASE_PHRASES.items()]

        def scan(text: bytes | None):
            words = (text or b"").translate(_NORMAL).split()
            spaced = b" " + b" ".join(words) + b" "
            starts, labels = [], set()
            for phrase, label in base:
                at = spaced.find(phrase)
                while at >= 0:
                    starts.append(at)
                    labels.add(label)
                    at = spaced.find(phrase, at + 1)
            if starts:
                first, last = (spaced.count(b" ", 0, f(starts)) for f in (min, max))
            else:
                first = last = None
            normal = spaced[1:-1].decode()
            found, at, word, spans = detections(normal, rules, keywords), 0, 0, []
            for start, end, rule in found:
                word += normal.count(" ", at, start)
                at = start
                spans.append({"label": rule.label, "start": word, "end": word + normal.count(" ", start, end) + 1})
            score = max([rule.sureness for *_, rule in found], default=_BASE_SCORE if starts else 0.0)
            return (len(words), len(starts), first, last, sorted(labels),
                    sorted(labels | {rule.label for *_, rule in found}), score, spans)

        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                columns = zip(*map(scan, batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                                 names=[id_col, *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        run, f"`{id_col}` {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, "
             "labels array<string>, score double, places array<struct<label string, start bigint, end bigint>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, how sure they are, and where the common phrases stand."""
    found = scan_licenses(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
