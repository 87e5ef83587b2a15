"""Personal data in documents: found by pattern, confirmed by checksum, weighed by context.

Everything is a built-in column expression. ``split`` gives the text between a pattern's
matches and ``regexp_extract_all`` the matches, so one pass over both yields every match's
place, and the text before a match is at hand as its context. The patterns start only where a
run of their characters starts and never give characters back, so a long run costs one visit.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.sources.tables import table

_LOCAL = r"[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Characters of an IBAN by country; also of countries that use the format without being registered.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
# As many characters as the country has, so that words after the number are no part of it.
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{n - 4}}}" for n, codes in _IBAN_LENGTHS.items())
_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Characters before a match that are looked at for context words.
_CONTEXT_CHARS = 48
_SPAN = "array<struct<start:int,kind:int,end:int,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _mod97(match: Column) -> Column:
    """ISO 13616: with the first four characters moved to the end and letters read as 10 to 35, the rest is 1."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    def step(rest: Column, letter: Column) -> Column:
        value = F.instr(F.lit(_LETTERS), letter) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.length(plain).between(15, 34) & (
        F.aggregate(F.filter(F.split(turned, ""), lambda x: x != ""), F.lit(0), step) == 1)


class Kind(NamedTuple):
    name: str
    hint: str              # what a text must match for the pattern to be tried at all
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float           # sureness of a confirmed match
    context: str           # words nearby that raise it


# The first four kinds are the basic ones; they need no context.
KINDS = [
    Kind("email", "@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "e-?mail|contact|write to|mailto"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13}", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.7, "card|visa|master|amex|credit|debit"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), 0.7, "phone|tel|call|mobile|fax|whatsapp"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
         _mod97, 0.9, "iban|account|bank"),
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|tax id"),
    Kind("secret", "[=:]", r"""(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{24,}+(?![A-Za-z0-9_+/-])""",
         lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.2,
         r"""(?:token|secret|password|passwd|api.?key|access.?key)["']?\s*[=:]\s*["']?$"""),
]
BASIC_KINDS = 4
# What context adds to a score, and the score from which a match is reported.
CONTEXT_SCORE, LEAST_SCORE = 0.3, 0.5


def _parts(text: Column, kind: Kind) -> Column:
    """Pairs of the text before each match and the match; the last pair has the rest and no match."""
    return F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _score(gap: Column, kind: Kind) -> Column:
    before = F.lower(F.substr(gap, F.greatest(F.length(gap) - _CONTEXT_CHARS + 1, F.lit(1))))
    return F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)


def _accepted(gap: Column, match: Column, kind: Kind) -> Column:
    return match.isNotNull() & kind.confirmed(match) & (_score(gap, kind) >= LEAST_SCORE)


def _places(text: Column, number: int) -> Column:
    kind = KINDS[number]
    empty = F.array().cast(_SPAN)

    def step(state: Column, part: Column) -> Column:
        gap, match = part["gap"], part["match"]
        start = state["at"] + F.length(gap)
        end = start + F.coalesce(F.length(match), F.lit(0))
        place = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), _score(gap, kind).alias("score"))
        return F.struct(end.alias("at"), F.when(_accepted(gap, match, kind), F.concat(state["spans"], F.array(place)))
                        .otherwise(state["spans"]).cast(_SPAN).alias("spans"))

    def found(parts: Column, at: Column) -> Column:
        return F.aggregate(parts, F.struct(at.alias("at"), empty.alias("spans")), step, lambda s: s["spans"])

    def in_runs(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: F.aggregate(
            run, F.lit(0), lambda n, part: n + F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, F.lit(-1)) + n)))
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(runs)), found))

    def cut(parts: Column) -> Column:
        # A list that grows is copied at each step, so long ones are built in runs of about the root of their length.
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        return _once(F.transform(F.sequence(F.lit(1), F.size(parts), width), lambda i: F.slice(parts, i, width)), in_runs)

    return F.when(text.rlike(kind.hint), _once(_parts(text, kind), cut)).otherwise(empty)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with ``spans_col``: start, kind (index in ``KINDS``), end and score of every finding.

    Places count code points, ends are exclusive, and spans are in order of start, then
    kind. A null or empty text has none. All rows and other columns are kept as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(spans_col, F.array_sort(F.concat(*(_places(text, i) for i in range(len(KINDS))))))


def _masked(text: Column, kind: Kind) -> Column:
    def part(pair: Column) -> Column:
        found = F.when(_accepted(pair["gap"], pair["match"], kind), F.lit(f"[{kind.name.upper()}]")).otherwise(pair["match"])
        return F.concat(pair["gap"], F.coalesce(found, F.lit("")))

    return F.when(text.rlike(kind.hint), F.array_join(F.transform(_parts(text, kind), part), "")).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each finding in ``text_col`` replaced by its kind in brackets; a null text stays null."""
    for kind in KINDS:
        docs = docs.withColumn(text_col, _masked(F.col(text_col), kind))
    return docs


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: numbers of e-mail, IP, card and phone findings, and where every finding stands."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*(F.lit(k.name) for k in KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{KINDS[i].name}")

    basic = F.filter("spans", lambda s: s["kind"] < BASIC_KINDS)
    return found.select("doc_id", *(number(i) for i in range(BASIC_KINDS)),
                        F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with personal data masked and ``n_chars`` counted anew; every row stays."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
