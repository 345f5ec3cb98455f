"""Column expressions to find, format and redact text spans. Offsets are in code points, with exclusive ends."""

import codecs
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it for each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute a prefix scan (cumulative sum by default) of an array of non-negative numbers in log n doubling steps."""

    def step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))), initial, step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `start`, `end`, `value` and `context`.

    The context is the text on both sides, up to `CONTEXT_CHARS` or the adjacent match. Offsets are derived from
    the lengths of the matches and the gaps between them, so the text is scanned twice regardless of match count.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def to_match_struct(end: Column, i: Column) -> Column:
            before = F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            after = gaps[i + 1].substr(1, CONTEXT_CHARS)
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.concat_ws(" ", before, after).alias("context"),
            )

        return F.transform(
            running(
                F.transform(
                    values, lambda value, i: F.length(gaps[i]) + F.length(value)
                )
            ),
            to_match_struct,
        )

    def build_matches_if_any(values: Column) -> Column:
        return spans_when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_if_any)


def spans_when(condition: Column, spans: Column) -> Column:
    """Return `spans` where the condition is true. Otherwise return an empty array without evaluating `spans`."""
    return F.when(condition, spans).otherwise(F.array())


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of `kinds`."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(list(kinds)), span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as `kind:start:end,kind:start:end`."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Spans must be sorted.

    Overlapping spans use the first span's placeholder. Text without spans, including null, is returned unchanged.
    """

    def replace_spans(utf32_bytes: Column, redacted_until: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(redacted_until[i], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= redacted_until[i], segment)

        suffix = slice_text(F.element_at(redacted_until, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    max_ends = running(F.array_prepend(spans["end"], 0), F.greatest)
    # Fixed-width UTF-32 allows constant-time indexing. UTF-8 would require a scan from the start for each slice.
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            max_ends, lambda bound: replace_spans(utf32_bytes, bound)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
