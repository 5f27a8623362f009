"""Find personal data with built-in functions only.

Regular expressions propose spans, checksums confirm them, and words nearby raise
or lower a score that decides about kinds whose form alone proves little.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.frames import let

_CONTEXT_CHARS = 40
# Matches handled at a time. Adding a span copies the list it joins, so lists stay short.
_BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap test that every text with a match passes. A match that
    ``confirm`` accepts scores ``score``, and ``context_gain`` more when a word of
    ``context`` stands within 40 characters; spans below 0.5 are dropped.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    context_gain: float = 0.1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn check: from the right, every second digit doubled with its digits added."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Mod-97 check of an account number: its first four characters go last, letters
    count from A = 10, and the whole number leaves 1 when divided by 97."""
    bare = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(bare, F.lit(5)), F.substr(bare, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


# A run that fails at its first character fails at all others, so look-behinds
# start each run once, and possessive repeats never give back what they took:
# scanning stays linear on texts without spaces. \G lets a match begin where the
# last one ended.
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.9, r"e-?mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.8, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][0-9 -]{12}",
         lambda m: F.length(_digits(m)).between(14, 19) & passes_luhn(_digits(m)), 0.8, r"card|visa|credit|karte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), 0.8, r"phone|call|tel|fax|mobile"),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
         r"(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", passes_mod_97, 0.8, r"iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"ssn|social security|tax id", 0.4),
    # Credentials that their form gives away, and long random strings next to a word for one.
    Kind("private_key", r"-----BEGIN (?:[A-Z]++ ){0,3}?PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END (?:[A-Z]++ ){0,3}?PRIVATE KEY-----)?",
         "PRIVATE KEY-----", lambda m: F.lit(True), 0.9, "key"),
    Kind("access_key", r"(?<![A-Za-z0-9_-])(?:A[KS]IA[0-9A-Z]{16}|gh[opsur]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,})(?![A-Za-z0-9])",
         "A[KS]IA|gh[opsur]_|xox", lambda m: F.lit(True), 0.9, "key|token"),
    Kind("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}", "[A-Za-z0-9+/_-]{20}",
         lambda m: (F.length(_digits(m)) >= 3) & m.rlike("[A-Za-z]"), 0.2,
         r"token|secret|api[_ -]?key|passw(?:or)?d|credential|bearer", 0.5),
)


def _spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, as structs that sort by start, then kind.

    The text between matches gives their places: match i begins after gaps 0 to i
    and the matches before it. Where each block of matches begins is summed up first,
    so the time stays in proportion to the number of matches.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")

    def located(found: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            match, before, after = F.get(found.matches, i), F.get(found.gaps, i), F.get(found.gaps, i + 1)
            start = state.at + F.char_length(before)
            near = F.concat_ws(" ", F.right(before, F.lit(_CONTEXT_CHARS)), F.left(after, F.lit(_CONTEXT_CHARS)))
            score = F.lit(kind.score) + F.when(near.rlike(f"(?i){kind.context}"), kind.context_gain).otherwise(0.0)
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                            (start + F.char_length(match)).alias("end"), F.lit(kind.name).alias("kind"),
                            score.alias("score"))
            keep = kind.confirm(match) & (score >= 0.5)
            return F.struct((start + F.char_length(match)).alias("at"),
                            F.when(keep, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans"))

        last = F.size(found.matches) - 1

        def width(total: Column, i: Column) -> Column:
            return total + F.char_length(F.get(found.gaps, i)) + F.char_length(F.get(found.matches, i))

        def members(block: Column) -> Column:
            return F.sequence(block * _BLOCK, F.least(block * _BLOCK + _BLOCK - 1, last))

        def next_block(state: Column, block: Column) -> Column:
            return F.struct(F.aggregate(members(block), state.at, width).alias("at"),
                            F.array_append(state.starts, F.struct(block.alias("block"), state.at.alias("at"))).alias("starts"))

        no_start = F.array().cast("array<struct<block:int,at:int>>")
        starts = F.aggregate(F.sequence(F.lit(0), F.floor(last / _BLOCK).cast("int")),
                             F.struct(F.lit(0).alias("at"), no_start.alias("starts")), next_block, lambda state: state.starts)
        return F.flatten(F.transform(starts, lambda s: F.aggregate(
            members(s.block), F.struct(s.at.alias("at"), none.alias("spans")), step, lambda state: state.spans)))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    split = let(matches, lambda m: F.when(F.size(m) > 0, let(F.struct(
        m.alias("matches"), F.split(text, kind.pattern, -1).alias("gaps")), located)).otherwise(none))
    return F.when(text.rlike(kind.hint), split).otherwise(none)


def find_personal_data(docs: DataFrame, text_col: str = "text",
                       kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """Every row of ``docs`` as ``doc`` (a struct) with its ``spans``.

    Spans have ``start`` and ``end`` (code points, end exclusive), ``kind``, ``rank``
    (place of the kind in ``kinds``) and ``score``, ordered by start, then kind.
    Matches of one kind are leftmost and never overlap; a match that fails its check
    is dropped without another try inside it. A NULL text is empty and has none.
    Rows do not depend on each other: one scan, no shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.flatten(F.array(*[_spans_of(text, kind, rank) for rank, kind in enumerate(kinds)]))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.explode(F.array(F.sort_array(found))).alias("spans"))
