"""Detect benchmark items in training documents, allowing for word substitutions.

A spaced seed is the hash of the words at the positions selected by a fixed mask. The masks are
chosen so that any window within the substitution limit matches on at least one seed, so there are no
false negatives. Document seeds are joined with benchmark seeds, and the words around each hit are
then compared. A Bloom filter of the benchmark seeds (at most 16 MB) prunes nearly all document seeds
before the join. A benchmark that saturates the filter makes the join larger but does not affect results.
"""

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import (
    DOC_KEY,
    join_doc_results,
    select_keyed_texts,
    sanitized_text,
)
from clickloom.llm.spans import let, spans_when, running
from clickloom.llm.words import split_at_punctuation
from clickloom.operators.joins import join_lookup
from clickloom.runtime import materialize, scratch_tables

# A mask lists the word ranges to hash, as (offset, length) pairs.
Mask = tuple[tuple[int, int], ...]

# A region is a slice of a document's words around one or more hits, starting at word index `first`.
_REGION_KEY = [*DOC_KEY, "first"]
_BLOOM_NUM_HASHES = 6
_BLOOM_BITS_PER_SEED = 32
_BLOOM_MAX_ADDRESS_BITS = 27


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    min_item_words: int = 8,
) -> DataFrame:
    """Add `contaminated` and `overlaps` (`item_id`, `start`, `end`, in words), given items with `item_id` and `text`.

    Matching ignores case and punctuation. A document overlaps an item if `window` consecutive words
    from each differ in at most `substitutions` positions. Shorter items must match exactly and in
    full, and are skipped if they are null, empty or below `min_item_words`. Duplicate items are
    reported under their smallest id. An overlap spans from the first to the last matching window of
    an alignment. Null or empty text is never flagged, and an empty benchmark flags nothing.
    """
    masks = build_spaced_seed_masks(window, substitutions)
    if not any(_mask_span(mask) <= min_item_words for mask in masks):
        masks.append(((0, min_item_words),))
    with scratch_tables(docs.sparkSession) as persist:
        items = persist(
            _deduplicate_items(benchmark).filter(
                F.size("words") >= min(min_item_words, window)
            )
        )
        item_seeds = persist(_extract_item_seeds(items, masks))
        regions = persist(
            _find_candidate_regions(
                select_keyed_texts(docs), masks, window, _build_bloom_filter(item_seeds)
            ).distinct()
        )
        overlaps = _verify_alignments(
            _align_regions(regions, items, item_seeds, window), window, substitutions
        )
        sorted_overlaps = F.sort_array(
            F.collect_set(F.struct("item_id", "start", "end"))
        )
        overlaps_by_doc = materialize(
            overlaps.groupBy(*DOC_KEY).agg(sorted_overlaps.alias("overlaps"))
        )

    def build_output(result: Mapping[str, Column]) -> Column:
        overlaps = result["overlaps"]
        return F.struct(
            overlaps.isNotNull().alias("contaminated"),
            F.coalesce(overlaps, F.array()).alias("overlaps"),
        )

    return join_doc_results(docs, overlaps_by_doc, build_output)


def build_spaced_seed_masks(window: int, substitutions: int) -> list[Mask]:
    """Build masks such that, for any `substitutions` positions in a window, some mask placement avoids them all.

    The window is split into `substitutions + 3` blocks, so at least three contain no substitution.
    Each mask selects one combination of three blocks and ignores the positions between them.
    """
    if substitutions < 0 or window < substitutions + 3:
        raise ValueError(
            "The window must be at least three words longer than the number of substitutions."
        )
    blocks = [
        (int(block[0]), len(block))
        for block in np.array_split(np.arange(window), substitutions + 3)
    ]
    return sorted(
        {
            tuple((start - selected[0][0], length) for start, length in selected)
            for selected in combinations(blocks, 3)
        }
    )


def _mask_span(mask: Mask) -> int:
    return sum(mask[-1])


def _hash_seeds(
    word_hashes: np.ndarray, masks: list[Mask]
) -> Iterator[tuple[Mask, np.ndarray]]:
    """Yield each mask with its seed at every position of `word_hashes` where it fits."""
    block_hashes = {
        length: arrays.hash_ngrams(word_hashes, length)
        for length in {length for mask in masks for _, length in mask}
    }
    for mask_index, mask in enumerate(masks):
        seeds = np.full(
            max(len(word_hashes) - _mask_span(mask) + 1, 0), mask_index, np.uint64
        )
        for offset, length in mask:
            seeds *= pow(arrays.GOLDEN_GAMMA, length, 1 << 64)
            seeds += block_hashes[length][offset : offset + len(seeds)]
        yield mask, seeds


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    def hash_slice(texts: pa.Array) -> pa.Array:
        words = split_at_punctuation(texts)
        return arrays.to_list_array(words.hashes().view(np.int64), words.offsets)

    @F.arrow_udf("array<long>")
    def hash_item_words(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(hash_slice, texts)

    items = benchmark.select(
        "item_id", hash_item_words(sanitized_text()).alias("words")
    )
    return (
        items.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )


def _extract_item_seeds(items: DataFrame, masks: list[Mask]) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = arrays.flatten_lists(batch["words"])
            for mask, seeds in _hash_seeds(words.to_numpy().view(np.uint64), masks):
                starts, seed_offsets = arrays.window_starts(offsets, _mask_span(mask))
                row_indices = arrays.offsets_to_row_indices(seed_offsets)
                columns = [
                    seeds[starts].view(np.int64),
                    batch["item"].take(row_indices),
                    starts - offsets[row_indices],
                ]
                yield pa.record_batch(columns, ["seed", "item", "item_position"])

    return items.mapInArrow(extract_seeds, "seed long, item long, item_position long")


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as a byte array. Spark aggregates the bits, so only the filter is collected."""
    address_bits = min(
        (item_seeds.count() * _BLOOM_BITS_PER_SEED + 64).bit_length(),
        _BLOOM_MAX_ADDRESS_BITS,
    )

    def compute_bit_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            for _ in range(_BLOOM_NUM_HASHES):
                yield pa.record_batch(
                    {"bit": (hashes >> (64 - address_bits)).astype(np.int32)}
                )
                hashes = arrays.mix64(hashes)

    bit_indices = item_seeds.select("seed").mapInArrow(compute_bit_indices, "bit int")
    nonzero_words = (
        bit_indices.groupBy(F.expr("bit DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << (address_bits - 6), "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of seeds that may be in the filter. Each probe tests only seeds that passed the last."""
    unused_bits = 64 - (8 * len(bloom) - 1).bit_length()
    positions = None
    for _ in range(_BLOOM_NUM_HASHES):
        bit_indices = (seeds >> unused_bits).view(np.int64)
        passed = np.flatnonzero(
            (bloom[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1).view(
                bool
            )
        )
        positions = passed if positions is None else positions[passed]
        seeds = arrays.mix64(seeds[passed])
    return positions


def _find_candidate_regions(
    texts: DataFrame, masks: list[Mask], window: int, bloom: np.ndarray
) -> DataFrame:
    """Return the document regions around seeds that pass the Bloom filter, with their `words` and seed `hits`."""
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            words = split_at_punctuation(batch["text"])
            hashes = words.hashes()
            hits_by_mask = [
                (
                    indices := _probe_bloom_filter(bloom_broadcast.value, seeds),
                    seeds[indices],
                )
                for _, seeds in _hash_seeds(hashes, masks)
            ]
            positions, seeds = map(np.concatenate, zip(*hits_by_mask))
            order = np.argsort(positions, kind="stable")
            positions, seeds = positions[order], seeds[order].view(np.int64)

            row_indices = np.searchsorted(words.offsets, positions, "right") - 1
            hits = pa.StructArray.from_arrays(
                [seeds, positions - words.offsets[row_indices]], ["seed", "position"]
            )
            is_first_hit = arrays.change_mask(row_indices) | (
                np.diff(positions, prepend=0) > 2 * window
            )
            row_indices = row_indices[is_first_hit]
            starts = np.maximum(
                positions[is_first_hit] - window, words.offsets[row_indices]
            )
            sizes = (
                np.minimum(
                    positions[np.roll(is_first_hit, -1)] + window,
                    words.offsets[row_indices + 1],
                )
                - starts
            )
            columns = {
                "first": starts - words.offsets[row_indices],
                "words": arrays.to_list_array(
                    hashes[arrays.concat_ranges(starts, sizes)].view(np.int64),
                    arrays.lengths_to_offsets(sizes),
                ),
                "hits": arrays.to_list_array(
                    hits, np.append(np.flatnonzero(is_first_hit), len(is_first_hit))
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOC_KEY} | columns
            )

    schema = "id long, version long, first long, words array<long>, hits array<struct<seed: long, position: long>>"
    return texts.mapInArrow(extract_regions, schema)


def _align_regions(
    regions: DataFrame, items: DataFrame, item_seeds: DataFrame, window: int
) -> DataFrame:
    """Join on seed and flag matching words around the hits in `agree`, starting at document word index `low`.

    An alignment maps word i of an item to word i + `shift` of a document. Its hits are grouped into
    window-sized bins, so rows stay small regardless of the overlap length.
    """

    def slice_words(
        column_name: str, offset: Column, low: Column, high: Column
    ) -> Column:
        return F.slice(
            column_name, (low - offset + 1).cast("int"), (high - low).cast("int")
        )

    shift = (F.col("position") - F.col("item_position")).alias("shift")
    hits = (
        regions.select(*_REGION_KEY, F.inline("hits"))
        .join(item_seeds, "seed")
        .groupBy(*_REGION_KEY, "item", shift, F.floor(F.col("position") / window))
        .agg(
            F.greatest(F.min("position") - window, "first").alias("from"),
            (F.max("position") + window).alias("to"),
        )
    )
    context_words = slice_words(
        "words", F.col("first"), F.col("from"), F.col("to")
    ).alias("around")
    hit_contexts = hits.join(regions, _REGION_KEY).select(
        *DOC_KEY, "item", "shift", "from", context_words
    )

    low = F.greatest("from", "shift")
    high = F.least(F.col("from") + F.size("around"), F.col("shift") + F.size("words"))
    aligned_slices = slice_words("around", F.col("from"), low, high), slice_words(
        "words", F.col("shift"), low, high
    )
    return join_lookup(hit_contexts, items, ["item"], "inner").select(
        *DOC_KEY,
        "item",
        "item_id",
        "shift",
        low.alias("low"),
        F.size("words").alias("item_words"),
        F.zip_with(
            *aligned_slices,
            lambda doc_word, item_word: (doc_word == item_word).cast("int"),
        ).alias("agree"),
    )


def _verify_alignments(
    aligned: DataFrame, window: int, substitutions: int
) -> DataFrame:
    """Return the `start` and `end` of each alignment that has a window within the substitution limit."""
    length = F.least("item_words", F.lit(window))
    min_matches = F.when(F.col("item_words") < window, length).otherwise(
        window - substitutions
    )

    def find_matching_windows(prefix_sums: Column) -> Column:
        starts = spans_when(
            F.size("agree") >= length, F.sequence(F.lit(0), F.size("agree") - length)
        )
        return F.filter(
            starts,
            lambda start: prefix_sums[start + length] - prefix_sums[start]
            >= min_matches,
        )

    windows = aligned.withColumn(
        "at",
        F.explode(let(running(F.array_prepend("agree", 0)), find_matching_windows)),
    )
    start = F.col("low") + F.col("at")
    alignments = windows.groupBy(*DOC_KEY, "item", "item_id", "shift")
    return alignments.agg(
        F.min(start).alias("start"), F.max(start + length).alias("end")
    )
