"""Remove word sequences that occur in an earlier document by streaming passages through suffix automata.

Streaming every document through every shard's automaton would be quadratic in corpus size, so anchors
route each passage to the relevant automaton:

1. Split texts into anchored segments. The first document containing an anchor is its owner. A segment
   whose anchor occurs in no other document cannot be a duplicate.
2. Partition the owners' passages, which form the reference set, into shards of bounded size, and build
   one suffix automaton per shard.
3. Group all other passages into blocks of bounded size, and join each automaton to its shard's blocks:
   by broadcast if the automata are small in total, otherwise by replicating it per block. Maximal
   spans are derived from the matching statistics. Skew from a frequent passage only adds more blocks.
4. A window not found in its owner may still occur in a third document. Repeat these steps for such
   windows, using their full content as the anchor, until none remain.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, automaton
from clickloom.llm.anchors import split_into_segments
from clickloom.llm.corpus import (
    DOC_KEY,
    join_doc_results,
    select_keyed_texts,
    sanitized_text,
)
from clickloom.llm.words import split_at_whitespace
from clickloom.operators.joins import join_lookup
from clickloom.runtime import materialize, scratch_tables

# A passage is a slice of a document's text beginning at word offset `start`.
_PASSAGE_KEY = [*DOC_KEY, "start"]
# Blocks are several times larger than shards to amortize the cost of loading the automaton.
_SHARDS_PER_BLOCK = 8


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 1 << 15,
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `n_words`, `kept_text` and `removed_spans` (`start`, `end`), the maximal runs of removed words.

    Words are split on ASCII whitespace and compared by 64-bit hashes of their exact bytes. A word is
    removed if it is part of a `min_words`-word sequence that also occurs in an input document with a
    smaller id. The first occurrence is therefore retained, as are duplicates within a document or across
    rows with the same id. `kept_text` preserves the formatting of the remaining text. Null or empty text
    has no words and an empty `kept_text`. `shard_words` and `max_broadcast_bytes` affect only performance.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}.")
    with scratch_tables(docs.sparkSession) as materialize_temp:
        pending, anchor_words, results = (
            select_keyed_texts(docs).withColumn("start", F.lit(0)),
            min_words // 2 + 1,
            [],
        )
        while not results or not pending.isEmpty():
            routes = materialize_temp(
                _route_segments(pending, min_words, anchor_words, shard_words)
            )
            passages = materialize_temp(_extract_passages(pending, routes, min_words))
            results.append(
                materialize_temp(
                    _match_passages(
                        passages,
                        min_words,
                        shard_words,
                        max_broadcast_bytes,
                        materialize_temp,
                    )
                )
            )
            pending, anchor_words = results[-1].filter(~F.col("matched")), min_words
        matches = reduce(DataFrame.union, results).filter("matched").groupBy(*DOC_KEY)
        spans_by_doc = materialize(
            matches.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )

    @F.arrow_udf(
        "n_words long, kept_text string, removed_spans array<struct<start: long, end: long>>"
    )
    def remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return arrays.map_slices(_remove_spans, texts, spans)

    return join_doc_results(
        docs,
        spans_by_doc,
        lambda result: remove_word_spans(sanitized_text(), result["spans"]),
    )


def _route_segments(
    passages: DataFrame, window_size: int, anchor_words: int, part_words: int
) -> DataFrame:
    """Return each passage's `segments` whose anchor occurs in multiple documents, with the anchor's `owner` and `part`.

    `part` buckets the anchor's maximum word offset, which distributes a very long owner document across shards.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            words = split_at_whitespace(batch["text"])
            segmented = split_into_segments(
                words.hashes(), words.offsets, window_size, anchor_words
            )
            columns = {
                "position": segmented.start,
                "windows": segmented.windows,
                "anchor": segmented.anchor,
            }
            yield pa.record_batch(
                {
                    name: batch[name].cast(pa.int64()).take(segmented.row)
                    for name in _PASSAGE_KEY
                }
                | columns
            )

    schema = (
        "id long, version long, start long, position long, windows long, anchor long"
    )
    segments = passages.select(*_PASSAGE_KEY, "text").mapInArrow(
        segment_batches, schema
    )
    part = F.max(F.expr(f"(start + position) DIV {part_words}")).alias("part")
    anchor_stats = segments.groupBy("anchor").agg(
        F.min("id").alias("owner"), F.max("id").alias("last"), part
    )
    routed = join_lookup(
        segments,
        anchor_stats.filter(F.col("owner") < F.col("last")).drop("last"),
        ["anchor"],
        "inner",
    )
    sorted_segments = F.sort_array(
        F.collect_set(F.struct("position", "windows", "owner", "part"))
    )
    return routed.groupBy(*_PASSAGE_KEY).agg(sorted_segments.alias("segments"))


def _extract_passages(
    passages: DataFrame, routes: DataFrame, window_size: int
) -> DataFrame:
    """Extract one passage for each run of adjacent segments with the same `owner` and `part`."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            words = split_at_whitespace(batch["text"])
            segments, segment_offsets = arrays.flatten_lists(batch["segments"])
            position, windows, owner, part = (
                field.to_numpy() for field in segments.flatten()
            )
            row = arrays.offsets_to_row_indices(segment_offsets)
            is_run_start = arrays.change_mask(
                row, owner, part, position - arrays.lengths_to_offsets(windows)[:-1]
            )
            row, start, end = (
                row[is_run_start],
                position[is_run_start],
                (position + windows)[np.roll(is_run_start, -1)] + window_size - 1,
            )
            columns = {
                "start": batch["start"].to_numpy()[row] + start,
                "owner": owner[is_run_start],
                "part": part[is_run_start],
                "size": end - start,
                "text": words.passages(
                    words.offsets[row] + start, words.offsets[row] + end
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(row) for name in DOC_KEY} | columns
            )

    schema = "id long, version long, start long, owner long, part long, size long, text binary"
    return (
        passages.select(*_PASSAGE_KEY, "text")
        .join(routes, _PASSAGE_KEY)
        .mapInArrow(extract_passages, schema)
    )


def _match_passages(
    passages: DataFrame,
    window_size: int,
    shard_words: int,
    max_broadcast_bytes: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split non-reference passages into `matched` and unmatched spans. Only unmatched spans retain their text."""
    is_reference = F.col("id") == F.col("owner")
    num_shards = (
        passages.filter(is_reference).agg(F.sum("size")).first()[0] or 0
    ) // shard_words + 1
    passages = passages.withColumn(
        "shard", F.pmod(F.xxhash64("owner", "part"), F.lit(num_shards))
    )

    candidates = passages.filter(~is_reference)
    num_blocks = F.ceil(F.sum("size") / (_SHARDS_PER_BLOCK * shard_words))
    block_counts = materialize_temp(
        candidates.groupBy("shard").agg(num_blocks.alias("blocks"))
    )
    blocks = (
        join_lookup(candidates, block_counts, ["shard"], "inner")
        .groupBy("shard", F.pmod(F.xxhash64(*_PASSAGE_KEY), "blocks").alias("block"))
        .agg(
            F.collect_set(
                F.struct(*_PASSAGE_KEY, F.col("text").cast("string").alias("text"))
            ).alias("passages")
        )
    )

    reference = (
        passages.filter(is_reference)
        .distinct()
        .join(block_counts, "shard")
        .groupBy("shard")
    )
    automata = materialize_temp(
        reference.applyInArrow(
            _build_automaton, "shard long, blocks long, automaton binary, bytes long"
        )
    )
    if (automata.agg(F.sum("bytes")).first()[0] or 0) <= max_broadcast_bytes:
        joined = blocks.join(F.broadcast(automata), "shard")
    else:
        replicated = automata.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        joined = blocks.join(replicated.hint("merge"), ["shard", "block"])

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized, block in zip(batch["automaton"], batch["passages"]):
                yield _match_batch(
                    serialized.as_py(),
                    pa.RecordBatch.from_struct_array(block.values),
                    window_size,
                )

    schema = "id long, version long, start long, end long, matched boolean, text binary"
    return joined.select("automaton", "passages").mapInArrow(match_blocks, schema)


def _build_automaton(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    words = split_at_whitespace(shard["text"].combine_chunks())
    serialized = automaton.build_automaton(
        words.hashes(), words.offsets, shard["id"].to_numpy()
    )
    columns = {"automaton": [serialized], "bytes": [len(serialized)]}
    return pa.table({name: shard[name][:1] for name in ("shard", "blocks")} | columns)


def _match_batch(
    serialized: bytes, passages: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    words = split_at_whitespace(passages["text"])
    match_lengths = automaton.matching_statistics(
        serialized, words.hashes(), words.offsets, passages["id"].to_numpy()
    )
    window_starts, window_offsets = arrays.window_starts(words.offsets, window_size)
    row, matched = (
        arrays.offsets_to_row_indices(window_offsets),
        match_lengths[window_starts + window_size - 1] >= window_size,
    )

    is_run_start = arrays.change_mask(row, matched)
    row, matched, start, end = (
        row[is_run_start],
        matched[is_run_start],
        window_starts[is_run_start],
        window_starts[np.roll(is_run_start, -1)] + window_size,
    )
    shift = passages["start"].to_numpy()[row] - words.offsets[row]
    text = arrays.extract_byte_ranges(
        words.data,
        words.starts[start],
        np.where(matched, words.starts[start], words.ends[end - 1]),
    )
    columns = {
        "start": start + shift,
        "end": end + shift,
        "matched": matched,
        "text": text,
    }
    return pa.record_batch(
        {name: passages[name].take(row) for name in DOC_KEY} | columns
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    words = split_at_whitespace(texts)
    _, offsets = arrays.flatten_bytes(texts)
    row, start, end = arrays.merge_spans_by_row(span_lists, words.offsets)
    # Remove each span together with its trailing whitespace.
    boundaries = np.append(words.starts, offsets[-1])
    start_byte = boundaries[words.offsets[row] + start]
    end_byte = boundaries[words.offsets[row] + end]
    kept_bytes = arrays.remove_byte_ranges(
        words.data, offsets, row, start_byte, np.minimum(end_byte, offsets[row + 1])
    )
    columns = [
        np.diff(words.offsets),
        kept_bytes.cast(pa.string()),
        arrays.to_span_lists(len(texts), row, start, end),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "kept_text", "removed_spans"]
    )
