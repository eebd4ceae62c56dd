"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

The patterns use possessive quantifiers and do not restart inside a run that has already failed to match. They find the
same matches as the naive patterns, but in linear time and without recursion, even on a megabyte of digits.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.spans import bind_once, find_match_spans

SPAN_TYPE = (
    "struct<start: int, precedence: int, end: int, byte_start: int, byte_end: int, "
    "kind: string, value: string, replacement: string>"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        weighted = F.transform(
            reversed_digits, lambda digit, index: digit * (1 + index % 2)
        )
        return (
            F.aggregate(
                weighted, F.lit(0), lambda total, n: total + n - 9 * (n > 9).cast("int")
            )
            % 10
            == 0
        )

    return bind_once(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(14, 19), passes_luhn(digits)),
    )


@dataclass(frozen=True)
class IdentifierKind:
    """Detection rules for one kind of identifier.

    `pattern` finds candidates and `is_valid` validates them. `hint` is a cheap prefilter that is true for every text
    containing a candidate. `identity` normalizes different formats of the same identifier to a canonical value.
    """

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


EMAIL = IdentifierKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    hint=lambda text: text.contains("@"),
)
IP = IdentifierKind(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    hint=lambda text: text.rlike(r"[0-9]\.[0-9]"),
    is_valid=_is_ip,
)
CARD = IdentifierKind(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    hint=lambda text: text.rlike(r"[0-9](?:[ -]?[0-9]){13}"),
    is_valid=_is_card,
    identity=_extract_digits,
)
PHONE = IdentifierKind(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    hint=lambda text: text.contains("+"),
    is_valid=lambda value: F.length(_extract_digits(value)).between(10, 15),
    identity=_extract_digits,
)
BASE_KINDS = (EMAIL, IP, CARD, PHONE)


def make_term_list_kind(name: str, terms: Sequence[str]) -> IdentifierKind:
    """Build an identifier kind that matches custom words or phrases, such as names or diagnoses, case-insensitively."""
    if not terms or not all(terms):
        raise ValueError("list at least one term, and no empty one")
    alternation = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    return IdentifierKind(name, pattern, hint=lambda text: text.rlike(pattern))


def may_contain_identifier(text: Column, kinds: Sequence[IdentifierKind]) -> Column:
    """Return a prefilter that is true for every text with an identifier, and false for null and most other texts."""
    return F.coalesce(
        reduce(lambda a, b: a | b, (kind.hint(text) for kind in kinds)), F.lit(False)
    )


def empty_spans() -> Column:
    return F.array().cast(f"array<{SPAN_TYPE}>")


def match_to_span(
    match: Column, precedence: int, kind: str, value: Column, replacement: Column
) -> Column:
    """Convert a match to a `SPAN_TYPE` struct, which sorts by start and then by precedence."""
    offsets = (match[name] for name in ("end", "byte_start", "byte_end"))
    return F.struct(
        match["start"], F.lit(precedence), *offsets, F.lit(kind), value, replacement
    ).cast(SPAN_TYPE)


def find_identifier_spans(
    text: Column, kinds: Sequence[IdentifierKind] = BASE_KINDS
) -> Column:
    """Return the valid matches as spans, sorted by start and then by `kinds` order. Invalid matches are not retried."""

    def find_spans_for_kind(precedence: int, kind: IdentifierKind) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        mask = F.lit(f"[{kind.name.upper()}]")
        spans = F.transform(
            valid_matches,
            lambda match: match_to_span(
                match, precedence, kind.name, kind.identity(match["value"]), mask
            ),
        )
        return F.when(kind.hint(text), spans).otherwise(empty_spans())

    return F.sort_array(
        F.concat(
            *(
                find_spans_for_kind(precedence, kind)
                for precedence, kind in enumerate(kinds)
            )
        )
    )
