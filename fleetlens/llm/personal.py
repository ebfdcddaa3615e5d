"""Personal data in texts, with DataFrame functions only.

Regular expressions propose spans, checksums (Luhn, modulo 97) and value ranges
confirm them, and words just before or after a span adjust its score. Every step works
on arrays within a row: nothing is shuffled and no Python runs on the executors.

E-mail addresses, IP addresses, card numbers and international phone numbers
are reported whenever they are valid. Account numbers, local phone numbers and
social-security-like numbers look like many harmless numbers: they are reported
when checksum and context bring their score to ``REPORTED``, and only outside
the spans already found.

Patterns use possessive loops and start only where a run of their characters
starts, so their time grows with the text and long runs cannot exhaust the stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORTED = 0.5
CONTEXT_CHARS = 40
BLOCK = 500

_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


# Length of account numbers (IBAN) by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban(length: int) -> str:
    """What follows the country in an account number: check digits, then groups of four."""
    fours, rest = divmod(length - 4, 4)
    return rf"[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


@dataclass(frozen=True)
class Kind:
    """``hint`` is text that must occur for the pattern to match; ``score`` holds before context counts."""

    name: str
    pattern: str
    hint: str = ""
    score: float = 1.0
    context: str = ""


SURE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
LIKELY = (
    Kind("iban", r"(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{c.replace(' ', '|')}){_iban(n)}" for n, c in _IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])",
         score=0.6, context="iban|account|konto|cuenta|compte"),
    Kind("local_phone", r"(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         score=0.3, context="phone|call|tel|fax|mobile|telefon|llam|appel"),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         "-", score=0.3, context="ssn|social security|tax id|national id"),
)


def _let(value: Column, body) -> Column:
    """``body`` of a value worked out once; a lambda would work out anything else again for each element."""
    return F.get(F.transform(F.array(value), body), 0)


def _running_sums(steps: Column) -> Column:
    """Inclusive running sums of an array, built in blocks so that long arrays stay affordable."""
    last = lambda sums: F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0))
    grow = lambda sums, x: F.concat(sums, F.array(last(sums) + x))
    none = F.array().cast("array<int>")

    def in_blocks(steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(steps), F.lit(1)) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda b: F.aggregate(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)), none, grow))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, block: grow(sums, last(block)))
        moved = lambda block, first: F.transform(block, lambda x: x + first)
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), moved))

    return _let(_let(steps, in_blocks), joined)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Whether an account number's check digits are right: letters count as 10 to 35."""
    code = F.regexp_replace(match, " ", "")
    signs = F.regexp_extract_all(F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4)), F.lit("."), F.lit(0))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(signs, F.lit(0), lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97) == 1


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return _mod_97(match) if kind == "iban" else F.lit(True)


def _spans(kind: Kind) -> Column:
    """Valid matches of one kind as ``kind, start, end, score``; positions in code points, end exclusive."""
    matches = F.col(f"_{kind.name}")
    gaps = F.slice(F.split("text", kind.pattern), F.lit(1), F.size(matches))
    ends = _running_sums(F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m)))
    before = lambda start: F.substring(F.col("text"), F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS)))
    around = lambda start, end: F.concat_ws("\n", before(start), F.substring(F.col("text"), end + 1, F.lit(CONTEXT_CHARS)))
    near = lambda start, end: F.lower(around(start, end)).rlike(kind.context) if kind.context else F.lit(False)

    def span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near(start, end), 0.3).otherwise(0.0))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"), _valid(kind.name, match).alias("valid"))

    found = F.filter(F.zip_with(matches, ends, span), lambda s: s["valid"] & (s["score"] >= REPORTED))
    plain = F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return F.when(F.size(matches) > 0, plain).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep`` as a struct), ``sure`` and ``likely`` spans of every text.

    Spans have ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``score``, ordered by kind and start. Null and empty texts have none.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    texts = docs.select(row, F.coalesce("text", F.lit("")).alias("text"))
    matches = [
        F.when(F.col("text").contains(k.hint), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(f"_{k.name}") for k in SURE + LIKELY]
    kinds = texts.select("row", "text", *matches).select("row", *[_spans(k).alias(k.name) for k in SURE + LIKELY])
    sure = kinds.select("row", F.concat(*[k.name for k in SURE]).alias("sure"), F.concat(*[k.name for k in LIKELY]).alias("_likely"))
    apart = lambda s: ~F.exists("sure", lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    return sure.select("row", "sure", F.filter("_likely", apart).alias("likely"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
