"""Detect personally identifiable information (PII) using only built-in Spark functions, without a shuffle.

For each PII kind, a regex finds candidate spans, a validator such as the Luhn or mod-97 checksum
filters them, and context words raise or lower their score. The patterns use possessive quantifiers and
lookbehinds to run in linear time and avoid stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import spans
from clickloom.llm.corpus import sanitized_text

POSITIVE_CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.3
# Context words suggesting that a number does not identify a person.
NEGATIVE_CONTEXT_PATTERN = (
    "version|build|order|invoice|serial|sku|isbn|tracking|dummy|placeholder"
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, index: term_fn(digit.try_cast("int"), index)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    digits = _digits(value)
    return F.length(digits).between(12, 19) & (
        _digit_sum(F.reverse(digits), luhn_term) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Check an IBAN's length and mod-97 checksum.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the remainder must be 1.
    """

    def mod97_step(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), compact.substr(1, 4))
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1
    )


def is_routing_number(value: Column) -> Column:
    """Check the ABA routing checksum: the digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    return (
        _digit_sum(value, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def is_ip_address(value: Column) -> Column:
    """Check that every octet is at most 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def is_phone_number(value: Column) -> Column:
    """Check that an international phone number has 9 to 15 digits."""
    return F.length(_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check that the SSN's area, group and serial numbers are in valid ranges."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII kind. `marker` is a substring of every match, used as a cheap prefilter."""

    kind: str
    pattern: str
    score: float
    support_words: str
    confirm: Callable[[Column], Column] | None = None
    marker: str = ""


# Validated matches from these recognizers are reported regardless of score.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        support_words="e-?mail|contact|write",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        support_words="ip|address|host|client|server",
        confirm=is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.6,
        support_words="card|credit|debit|visa|mastercard|amex|payment",
        confirm=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        support_words="phone|telephone|tel|call|mobile|fax",
        confirm=is_phone_number,
        marker="+",
    ),
)

# Validated matches from these recognizers must also meet the score threshold. Most need a context word to do so.
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        score=0.8,
        support_words="iban|account|bank|transfer",
        confirm=is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.4,
        support_words="ssn|social security|taxpayer",
        confirm=is_social_security_number,
        marker="-",
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w+-].)[0-9]{8}(?![\w-])",
        score=0.25,
        support_words="routing|aba|bank",
        confirm=is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.35,
        support_words="phone|telephone|tel|call|mobile|fax",
        marker="-",
    ),
)

BASE_KINDS = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
KINDS = BASE_KINDS + [recognizer.kind for recognizer in SCORED_RECOGNIZERS]


def find_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add `pii` spans (`kind`, `start`, `end`, `score`), sorted by start and kind, and `redacted_text`.

    Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped
    without retrying. Spans of different kinds may overlap. Null or empty text has no spans and is
    returned unchanged. Rows are processed independently, so duplicates and null ids have no effect.
    """

    def detect_spans(text: Column) -> Column:
        base = [_apply_recognizer(text, recognizer) for recognizer in BASE_RECOGNIZERS]
        scored = F.concat(
            *(_apply_recognizer(text, recognizer) for recognizer in SCORED_RECOGNIZERS)
        )
        return spans.sort_spans(
            F.concat(*base, F.filter(scored, lambda span: span["score"] >= min_score)),
            KINDS,
        )

    annotated = docs.withColumn("pii", spans.let(sanitized_text(), detect_spans))
    return annotated.withColumn(
        "redacted_text", spans.redact(F.make_valid_utf8("text"), F.col("pii"))
    )


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def score_match(match: Column) -> Column:
        def has_context(pattern: str) -> Column:
            return match["context"].rlike(rf"(?i)\b(?:{pattern})\b").cast("int")

        score = (
            recognizer.score
            + POSITIVE_CONTEXT_BOOST * has_context(recognizer.support_words)
            - NEGATIVE_CONTEXT_PENALTY * has_context(NEGATIVE_CONTEXT_PATTERN)
        )
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
        )

    candidates = spans.find_matches(text, recognizer.pattern)
    if recognizer.confirm:
        candidates = F.filter(
            candidates, lambda match: recognizer.confirm(match["value"])
        )
    return spans.spans_when(
        text.contains(recognizer.marker), F.transform(candidates, score_match)
    )
