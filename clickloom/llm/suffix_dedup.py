"""Exact substring deduplication: remove all copies of long repeated byte strings by merging Burrows-Wheeler transforms.

The transform (BWT) of a whole corpus is too large for one task, so suffixes are partitioned by content:

1. Split texts into anchored segments. A segment with a unique anchor cannot contain a duplicate.
2. Deduplicate identical segments and count their copies, so a frequent passage is indexed only once.
3. Partition segments by anchor into groups of bounded size. Each task builds a BWT per shard of its
   group, merges them, and derives the repeated intervals from the longest common prefixes (LCP).
4. Process skewed anchors, which have too many distinct segments for one group, recursively with
   longer anchors, up to the full window length. No segments are dropped or truncated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, bwt
from clickloom.llm.anchors import split_into_segments
from clickloom.llm.corpus import (
    DOC_KEY,
    join_doc_results,
    select_keyed_texts,
    sanitized_text,
)
from clickloom.operators.joins import join_lookup
from clickloom.runtime import materialize, scratch_tables

_SEGMENT_KEY = ["segment_id", "segment_version"]
_SHARD_BYTES = 1 << 15
_CHUNK_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, group_bytes: int = 1 << 17
) -> DataFrame:
    """Add `kept_bytes` and `removed_spans` (`start`, `end`), the maximal byte ranges removed from the UTF-8 text.

    A byte is removed if it lies in a substring of length `min_bytes` that also occurs elsewhere in the
    input, including overlapping matches in the same text. All occurrences are removed, so no copy of a
    duplicate row's text is retained. `kept_bytes` may split a multi-byte character. Null, empty and shorter
    texts are left intact, and ids do not affect matching. `group_bytes` controls task size, not the result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}.")
    strings = select_keyed_texts(docs).withColumns(
        {"text": F.col("text").cast("binary"), "copies": F.lit(1).cast("long")}
    )
    repeated_spans = _find_repeated_spans(
        strings, min_bytes, math.ceil(min_bytes / 3), group_bytes
    )
    spans_by_doc = repeated_spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )

    @F.arrow_udf(
        "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return arrays.map_slices(_remove_spans, texts, spans)

    return join_doc_results(
        docs,
        spans_by_doc,
        lambda result: remove_spans_udf(sanitized_text(), result["spans"]),
    )


def _find_repeated_spans(
    strings: DataFrame, window: int, anchor_length: int, group_bytes: int
) -> DataFrame:
    """Return the spans (`start`, `end`) that together cover exactly the repeated windows of each keyed string."""
    with scratch_tables(strings.sparkSession) as write_scratch:
        occurrences = write_scratch(
            _extract_segments(
                strings, _find_shared_segments(strings, window, anchor_length), window
            )
        )
        segments = write_scratch(
            occurrences.groupBy(*_SEGMENT_KEY, "anchor", "text").agg(
                F.sum("copies").alias("copies")
            )
        )
        segments = segments.withColumnsRenamed(dict(zip(_SEGMENT_KEY, DOC_KEY)))

        anchor_sizes = write_scratch(
            segments.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
        )
        is_skewed = (F.col("size") > 2 * group_bytes) & F.lit(anchor_length < window)
        num_skewed, unskewed_bytes = anchor_sizes.agg(
            F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("size")))
        ).first()
        skewed_anchors = anchor_sizes.filter(is_skewed).select("anchor")
        skewed_anchors = (
            write_scratch(skewed_anchors) if num_skewed else skewed_anchors.limit(0)
        )

        spans = _merge_groups(
            segments.join(skewed_anchors, "anchor", "left_anti"),
            window,
            (unskewed_bytes or 0) // group_bytes + 1,
        )
        if num_skewed:
            next_length = window - (window - anchor_length) // 12
            spans = spans.union(
                _find_repeated_spans(
                    segments.join(skewed_anchors, "anchor"),
                    window,
                    next_length,
                    group_bytes,
                )
            )
        occurrence_spans = join_lookup(
            occurrences,
            spans.toDF(*_SEGMENT_KEY, "start", "end"),
            _SEGMENT_KEY,
            "inner",
        )
        return materialize(
            occurrence_spans.selectExpr(
                *DOC_KEY, "position + start AS start", "position + end AS end"
            )
        )


def _find_shared_segments(
    strings: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return each string's `segments` whose anchor occurs more than once in the input."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches, _CHUNK_BYTES):
            data, offsets = arrays.flatten_bytes(batch["text"])
            segmented = split_into_segments(
                data.astype(np.uint64), offsets, window, anchor_length
            )
            counts = batch["copies"].to_numpy()[segmented.row] + segmented.recurs
            columns = {
                "position": segmented.start,
                "windows": segmented.windows,
                "anchor": segmented.anchor,
                "uses": counts,
            }
            yield pa.record_batch(
                {name: batch[name].take(segmented.row) for name in DOC_KEY} | columns
            )

    schema = (
        "id long, version long, position long, windows long, anchor long, uses long"
    )
    with scratch_tables(strings.sparkSession) as write_scratch:
        segments = write_scratch(
            strings.select(*DOC_KEY, "text", "copies").mapInArrow(
                segment_batches, schema
            )
        )
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("uses").alias("uses"))
            .filter(F.col("uses") > 1)
        )
        candidates = join_lookup(
            segments, shared_anchors.select("anchor"), ["anchor"], "inner"
        ).groupBy(*DOC_KEY)
        return materialize(
            candidates.agg(
                F.collect_set(F.struct("position", "windows", "anchor")).alias(
                    "segments"
                )
            )
        )


def _extract_segments(
    strings: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return one row per candidate segment, with its bytes and a 128-bit content hash as its key."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            data, offsets = arrays.flatten_bytes(batch["text"])
            segments, segment_offsets = arrays.flatten_lists(batch["segments"])
            position, windows, anchor = (
                field.to_numpy() for field in segments.flatten()
            )
            row = arrays.offsets_to_row_indices(segment_offsets)
            text = arrays.extract_byte_ranges(
                data,
                offsets[row] + position,
                offsets[row] + position + windows + window - 1,
            )
            columns = {"position": position, "anchor": anchor, "text": text}
            yield pa.record_batch(
                {name: batch[name].take(row) for name in (*DOC_KEY, "copies")} | columns
            )

    schema = (
        "id long, version long, copies long, position long, anchor long, text binary"
    )
    occurrences = (
        strings.select(*DOC_KEY, "text", "copies")
        .join(candidates, DOC_KEY)
        .mapInArrow(extract_segments, schema)
    )
    return occurrences.withColumns(
        {name: F.xxhash64(F.lit(name), "text") for name in _SEGMENT_KEY}
    )


def _merge_groups(segments: DataFrame, window: int, num_groups: int) -> DataFrame:
    def merge_transforms(group: pa.Table) -> pa.Table:
        # Shard each anchor's segments round-robin so that their long common prefixes are handled in the merge.
        num_shards = max(2, math.ceil(group["text"].nbytes / _SHARD_BYTES))
        shard_rows = [
            np.arange(shard, len(group), num_shards)
            for shard in range(min(num_shards, len(group)))
        ]
        group = group.sort_by("anchor").take(np.concatenate(shard_rows))
        texts = group["text"].combine_chunks()
        copies = group["copies"].to_numpy()
        row, start, end = _find_repeats(
            texts, copies, arrays.lengths_to_offsets(list(map(len, shard_rows))), window
        )
        return pa.table(
            {name: group[name].take(row) for name in DOC_KEY}
            | {"start": start, "end": end}
        )

    grouped = segments.withColumn(
        "group", F.pmod(F.xxhash64("anchor"), F.lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(
        merge_transforms, "id long, version long, start long, end long"
    )


def _find_repeats(
    texts: pa.Array, copies: np.ndarray, shard_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each run of repeated windows, counting each text `copies` times."""
    shards = [
        bwt.transform(*arrays.flatten_bytes(texts[lo:hi]))
        for lo, hi in zip(shard_offsets, shard_offsets[1:])
    ]
    interleave, lcp = bwt.merge([symbols for symbols, _ in shards], window)

    offsets = arrays.lengths_to_offsets(arrays.value_lengths(texts) + 1)
    row = arrays.offsets_to_row_indices(offsets)
    suffixes = np.concatenate(
        [base + order for base, (_, order) in zip(offsets[shard_offsets], shards)]
    )[interleave]
    interval_ids = np.cumsum(lcp < window)
    is_repeated = np.empty(len(row), bool)
    is_repeated[suffixes] = (np.bincount(interval_ids, copies[row[suffixes]]) > 1)[
        interval_ids
    ]

    start, end = arrays.find_runs(
        is_repeated & (np.arange(len(row)) + window < offsets[row + 1])
    )
    base = offsets[row[start]]
    return row[start], start - base, end - base + window - 1


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    row, start, end = arrays.merge_spans_by_row(span_lists, offsets)
    kept_bytes = arrays.remove_byte_ranges(
        data, offsets, row, offsets[row] + start, offsets[row] + end
    )
    removed_spans = arrays.to_span_lists(len(texts), row, start, end)
    return pa.StructArray.from_arrays(
        [kept_bytes, removed_spans], ["kept_bytes", "removed_spans"]
    )
