"""Group documents whose word shingles meet a Jaccard similarity threshold, with no false negatives.

1. Prune documents that have too many exclusive shingles to reach the threshold.
2. Deduplicate the shingle sets. Each distinct set is called a member.
3. Order shingles from rare to frequent. Two similar sets must share a shingle in their prefixes, so
   each member is assigned only to the blocks of its prefix shingles (prefix and positional filtering).
4. Split blocks into tiles of bounded size. A task indexes a tile's count vectors in an R-tree,
   probes it with each member, and verifies the candidate pairs against their shingles. It skips
   pairs that are already connected, so it emits fewer links than it has members.
5. In blocks with multiple tiles, probe all tiles with the members outside the largest component.
   A large cluster of near duplicates is already one component by then and adds no further cost.

`join_similar_documents` returns the links (similar pairs) themselves. It shares the first three steps,
then probes every tile's tree with all members of its block.
"""

from collections.abc import Callable, Iterator, Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_doc_results,
    doc_key_columns,
    select_keyed_texts,
    sanitized_text,
)
from clickloom.llm.rtree import CountTree, count_vectors
from clickloom.llm.words import split_at_whitespace
from clickloom.operators.components import contract_to_stars
from clickloom.operators.joins import join_lookup
from clickloom.runtime import materialize, scratch_tables

TILE_SHINGLES = 1 << 19
# A member's weight is its shingle count plus this overhead, which also bounds the number of members per tile.
_MEMBER_WEIGHT = 128
# Target members per tile where it causes little replication. Small tiles spread a group across many tasks.
_TILE_MEMBERS = 64


class SimilarityJoinResult(NamedTuple):
    """The `links` between classes of documents with identical shingle sets, and each document's `membership`."""

    links: DataFrame
    membership: DataFrame


def join_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarityJoinResult:
    """Find every link as defined by `group_near_duplicates`, without expanding duplicates into pairs.

    Documents with identical shingle sets form an equivalence class, represented by its smallest id.
    `links` has one row per pair of similar classes: `doc_id`, `other_id` (>= `doc_id`) and `similarity`.
    `membership` is `docs` plus `representative_id` and `n_links`, the number of other similar documents.
    Duplicate rows count as one document. A document with no words represents itself and has no links.
    Cost grows with the number of links, so prefer `group_near_duplicates` if you only need groups.
    """
    ratio = _validate_and_convert_threshold(shingle_words, threshold)
    with scratch_tables(docs.sparkSession) as persist:
        members, digests, block_members = _generate_candidates(
            docs, shingle_words, ratio, persist
        )
        digests = persist(digests.distinct())
        classes = digests.groupBy("digest").agg(
            F.min("id").alias("first"), F.count("*").alias("copies")
        )
        classes = persist(classes.join(members.drop("shingles"), "digest"))

        links = _score_candidate_pairs(
            _build_tile_pair_cells(block_members, tile_shingles), members, ratio
        ).distinct()
        for side in ("a", "b"):
            links = join_lookup(
                links,
                classes.toDF(*(f"{name}_{side}" for name in classes.columns)),
                [f"member_{side}"],
            )
        links = persist(links.drop("digest_a", "digest_b"))
        endpoints = links.select(
            F.stack(F.lit(2), "member_a", "copies_b", "member_b", "copies_a").alias(
                "member", "others"
            )
        )
        degrees = classes.join(
            endpoints.groupBy("member").agg(F.sum("others").alias("others")),
            "member",
            "left",
        )
        degrees_by_doc = materialize(
            join_lookup(digests, degrees, ["digest"]).select(
                *DOC_KEY, "first", "copies", "others"
            )
        )
        ids = (_as_doc_id(func("first_a", "first_b")) for func in (F.least, F.greatest))
        links = materialize(
            links.select(*ids, "similarity").toDF("doc_id", "other_id", "similarity")
        )

    def build_output(result: Mapping[str, Column]) -> Column:
        n_links = F.zeroifnull(result["copies"] - 1) + F.zeroifnull(result["others"])
        representative = _as_doc_id(F.coalesce(result["first"], result["id"]))
        return F.struct(
            representative.alias("representative_id"), n_links.alias("n_links")
        )

    return SimilarityJoinResult(
        links, join_doc_results(docs, degrees_by_doc, build_output)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group near duplicates into connected components, adding `n_shingles`, `component_id` and `is_first`.

    A document's shingle set holds the 64-bit hashes of its distinct n-grams of `shingle_words` words,
    split on ASCII whitespace with A to Z lowercased. A shorter text yields one shingle. Two documents
    are linked if their similarity is at least `threshold`, using exact arithmetic. `component_id` is the
    smallest id in the component, or null if there is none, and `is_first` marks one document with that id
    per component. Duplicate rows count as one document. Text that is null or has no words has no
    shingles or links. `tile_shingles` controls the work per task and does not affect results.
    """
    components = _find_document_components(
        docs, shingle_words, threshold, tile_shingles
    )

    @F.arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(
            lambda text_slice: pa.array(
                np.diff(build_shingle_sets(text_slice, shingle_words)[1])
            ),
            texts,
        )

    def build_output(result: Mapping[str, Column]) -> Column:
        doc_key = F.struct(*(result[name].alias(name) for name in DOC_KEY))
        first_key = F.coalesce(result["first"], doc_key)
        return F.struct(
            _as_doc_id(first_key["id"]).alias("component_id"),
            (first_key == doc_key).alias("is_first"),
        )

    return join_doc_results(
        docs.withColumn("n_shingles", count_shingles(sanitized_text())),
        components,
        build_output,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per `group_near_duplicates` group, preserving the columns of `docs`."""
    duplicates = _find_document_components(
        docs, shingle_words, threshold, TILE_SHINGLES
    ).filter(F.col("first") != F.struct(*DOC_KEY))
    other_columns = [F.col(f"`{name}`") for name in docs.drop("text").columns]
    packed = docs.select(*doc_key_columns(), "text", F.struct(*other_columns)).toDF(
        *DOC_KEY, "text", "others"
    )
    # Duplicate rows are pruned before the shuffle, and the join reuses that shuffle's partitioning.
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(F.col("others").cast("string"))
    )
    deduplicated = (
        packed.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .join(duplicates, DOC_KEY, "left")
        .filter("first IS NULL")
    )
    return deduplicated.select("text", "others.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = split_at_whitespace(texts, fold_ascii_case=True)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts, offsets = arrays.window_starts(
        arrays.lengths_to_offsets(word_counts + padding), shingle_words
    )
    shingles = arrays.mix64(arrays.hash_ngrams(padded, shingle_words)[starts]).view(
        np.int64
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        arrays.change_mask(shingles, arrays.offsets_to_row_indices(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _validate_and_convert_threshold(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word at least, and the threshold must be above 0 and at most 1."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _as_doc_id(key_id: Column) -> Column:
    return F.nullif(key_id, F.lit(NULL_ID_SENTINEL))


def _generate_candidates(
    docs: DataFrame,
    shingle_words: int,
    ratio: Fraction,
    persist: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members, the digest mapping each document to its member, and the members' block assignments."""
    texts = select_keyed_texts(docs)
    exclusive_counts = persist(_count_exclusive_shingles(texts, shingle_words, ratio))
    with scratch_tables(docs.sparkSession) as persist_temp:
        shingle_sets = persist_temp(
            _build_candidate_sets(texts, exclusive_counts, shingle_words, ratio)
        )
        distinct_sets = shingle_sets.groupBy("digest").agg(
            F.first("shingles").alias("shingles")
        )
        members = persist(
            distinct_sets.withColumn("member", F.monotonically_increasing_id())
        )
        digests = persist(shingle_sets.drop("shingles"))
    return (
        members,
        digests,
        persist(_prune_blocks(persist(_assign_prefix_blocks(members, ratio)), ratio)),
    )


def _find_document_components(
    docs: DataFrame, shingle_words: int, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return the `DOC_KEY` of each document that may have a link, with its component's smallest key as `first`."""
    ratio = _validate_and_convert_threshold(shingle_words, threshold)
    with scratch_tables(docs.sparkSession) as persist:
        members, digests, block_members = _generate_candidates(
            docs, shingle_words, ratio, persist
        )
        stars = _connect_members(members, block_members, ratio, tile_shingles, persist)

        labelled = persist(
            join_lookup(
                digests,
                _add_component_labels(members.drop("shingles"), stars),
                ["digest"],
                "inner",
            )
        )
        representatives = labelled.groupBy("label").agg(
            F.min(F.struct(*DOC_KEY)).alias("first")
        )
        return materialize(
            join_lookup(labelled, representatives, ["label"], "inner")
            .select(*DOC_KEY, "first")
            .distinct()
        )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return `own`, a lower bound on the number of shingles exclusive to each document.

    All documents sample the same fraction of the hash range, somewhat larger than the fraction of
    exclusive shingles that the threshold allows. An underestimate only means a document is not pruned.
    """
    sample_cutoff = min(1 << 16, int((1 - ratio) * Fraction(3, 2) * (1 << 16)) + 1024)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            sampled = np.flatnonzero(shingles & 0xFFFF < sample_cutoff)
            row_indices = np.searchsorted(offsets, sampled, "right") - 1
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOC_KEY}
                | {"shingle": shingles[sampled]}
            )

    shingles = texts.mapInArrow(
        sample_shingles, "id long, version long, shingle long"
    ).groupBy("shingle")
    frequencies = shingles.agg(
        F.count("*").alias("holders"), *(F.min(name).alias(name) for name in DOC_KEY)
    )
    return (
        frequencies.filter(F.col("holders") == 1)
        .groupBy(*DOC_KEY)
        .agg(F.count("*").alias("own"))
    )


def _build_candidate_sets(
    texts: DataFrame, exclusive_counts: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return `shingles` and their `digest` for documents that may share enough shingles to reach the threshold."""

    def shingle_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            n_exclusive = batch["own"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (
                (sizes - n_exclusive) * ratio.denominator >= sizes * ratio.numerator
            )
            yield batch.select(DOC_KEY).append_column(
                "shingles", arrays.to_list_array(shingles, offsets)
            ).filter(is_candidate)

    schema = "id long, version long, shingles array<long>"
    shingle_sets = texts.join(exclusive_counts, DOC_KEY, "left").mapInArrow(
        shingle_candidates, schema
    )
    return shingle_sets.withColumn(
        "digest", F.array(*(F.xxhash64(F.lit(seed), "shingles") for seed in range(2)))
    )


def _assign_prefix_blocks(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign members to blocks by prefix filtering, with `hub` as the blocking key.

    A shingle's hub is the smallest member id containing it, so the many shingles shared by a cluster of
    near duplicates map to one block. In two similar sets, all other shared shingles sort after the
    rarest shared one, so only shingles followed by enough others need to be considered.
    """
    exploded = members.selectExpr(
        "member", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("member").alias("hub")
    )
    shared_shingles = join_lookup(
        exploded, frequencies.filter(F.col("holders") > 1), ["shingle"], "inner"
    )
    suffix_window = Window.partitionBy("member").orderBy(
        F.desc("holders"), F.desc("hub")
    )
    return (
        shared_shingles.groupBy("member", "size", "holders", "hub")
        .count()
        .withColumn("following", F.sum("count").over(suffix_window))
        .filter(
            F.col("following") * ratio.denominator >= F.col("size") * ratio.numerator
        )
        .groupBy("hub", "member", "size")
        .agg(F.max("following").alias("following"))
    )


def _prune_blocks(block_members: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep assignments that can yield a link, adding the block's `total` weight, member count (`crowd`) and `centre`.

    A member is kept if its suffix length (`following`) could make it similar to the block's smallest set.
    This prunes templated texts that differ too much. The centre has the highest ratio of `following` to size.
    """
    min_sizes = block_members.groupBy("hub").agg(F.min("size").alias("smallest"))
    min_union_size = F.col("size") + F.col("smallest") - F.col("following")
    candidates = (
        join_lookup(block_members, min_sizes, ["hub"], "inner")
        .filter(
            F.col("following") * ratio.denominator >= min_union_size * ratio.numerator
        )
        .withColumn("weight", F.col("size") + _MEMBER_WEIGHT)
    )
    centre = F.max(F.struct(F.col("following") / F.col("size"), "size", "member"))[
        "member"
    ]
    block_stats = (
        candidates.groupBy("hub")
        .agg(F.sum("weight"), F.count("*"), centre)
        .toDF("hub", "total", "crowd", "centre")
    )
    return join_lookup(
        candidates, block_stats.filter(F.col("crowd") > 1), ["hub"], "inner"
    )


def _connect_members(
    members: DataFrame,
    block_members: DataFrame,
    ratio: Fraction,
    tile_weight: int,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the members' connected components as star graphs."""

    def build_round_cell(tile: Column, hash_round: Column) -> Column:
        return _cell_struct(tile, hash_round, indexed=True, probes=True)

    block_members = block_members.withColumn(
        "tiles", _tile_count(tile_weight, F.lit(_TILE_MEMBERS))
    )
    # To merge components across a large block's tiles, add a second hash round and replicate the centre to every tile.
    hashed_cells = _transform_range(
        F.least("tiles", F.lit(2)),
        lambda hash_round: build_round_cell(
            _assign_tile("tiles", hash_round), hash_round
        ),
    )
    centre_cells = _transform_range(
        F.col("tiles"), lambda tile: build_round_cell(tile, F.lit(0).cast("long"))
    )
    cells = F.when(F.col("member") == F.col("centre"), centre_cells).otherwise(
        hashed_cells
    )
    tiles = block_members.select("hub", "member", F.explode(cells).alias("cell"))
    stars = contract_to_stars(
        _search(tiles.withColumn("label", F.col("member")), members, ratio)
    )

    large_blocks = persist(
        _add_component_labels(block_members.filter(F.col("tiles") > 1), stars)
    )
    residual_links = persist(
        _search(_build_residual_cells(large_blocks, tile_weight), members, ratio)
    )
    return (
        stars
        if residual_links.isEmpty()
        else contract_to_stars(stars.unionByName(residual_links))
    )


def _build_residual_cells(block_members: DataFrame, tile_weight: int) -> DataFrame:
    """Build cells pairing each tile of a block with each tile of the members outside its largest component."""
    components = block_members.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    largest = F.max(F.struct("weight", "label", "count"))
    residual_stats = components.groupBy("hub").agg(
        largest["label"].alias("largest"),
        (F.sum("count") - largest["count"]).alias("strays"),
        F.ceil((F.sum("weight") - largest["weight"]) / tile_weight).alias(
            "stray_tiles"
        ),
    )
    index_cells = _transform_range(
        F.col("stray_tiles"),
        lambda other_tile: _cell_struct(
            _assign_tile("tiles"), other_tile, indexed=True, probes=False
        ),
    )
    probe_cells = _transform_range(
        F.col("tiles"),
        lambda other_tile: _cell_struct(
            other_tile, _assign_tile("stray_tiles"), indexed=False, probes=True
        ),
    )
    cells = F.when(F.col("label") == F.col("largest"), index_cells).otherwise(
        F.concat(index_cells, probe_cells)
    )
    unresolved = join_lookup(
        block_members, residual_stats.filter(F.col("strays") > 0), ["hub"], "inner"
    )
    unresolved = unresolved.withColumn(
        "tiles", _tile_count(tile_weight, F.greatest("strays", F.lit(_TILE_MEMBERS)))
    )
    return unresolved.select("hub", "member", "label", F.explode(cells).alias("cell"))


def _build_tile_pair_cells(block_members: DataFrame, tile_weight: int) -> DataFrame:
    """Build one cell for each unordered pair of tiles in a block, including each tile with itself."""
    member_tile = _assign_tile("tiles")

    def build_pair_cell(other_tile: Column) -> Column:
        return _cell_struct(
            F.least(member_tile, other_tile),
            F.greatest(member_tile, other_tile),
            indexed=member_tile <= other_tile,
            probes=member_tile >= other_tile,
        )

    tiled = block_members.withColumn("tiles", F.ceil(F.col("total") / tile_weight))
    return tiled.select(
        "hub",
        "member",
        F.explode(_transform_range(F.col("tiles"), build_pair_cell)).alias("cell"),
    )


def _tile_count(tile_weight: int, tile_members: Column) -> Column:
    return F.ceil(
        F.greatest(F.col("total") / tile_weight, F.col("crowd") / tile_members)
    )


def _transform_range(count: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), count - 1), func)


def _assign_tile(tile_count_column: str, *seeds: Column) -> Column:
    return F.pmod(F.xxhash64("member", *seeds), F.col(tile_count_column))


def _cell_struct(
    row: Column, column: Column, *, indexed: Column | bool, probes: Column | bool
) -> Column:
    roles = F.lit(indexed).alias("indexed"), F.lit(probes).alias("probes")
    return F.struct(row.alias("row"), column.alias("column"), *roles)


def _add_component_labels(rows: DataFrame, stars: DataFrame) -> DataFrame:
    """Add `label`, the smallest member id in each member's component."""
    joined = rows.join(stars.withColumnRenamed("node", "member"), "member", "left")
    return joined.withColumn("label", F.coalesce("smaller", "member")).drop("smaller")


def _search(cells: DataFrame, members: DataFrame, ratio: Fraction) -> DataFrame:
    """Return links between the labels of similar members within each cell."""

    def search_tree(cell: pa.Table) -> pa.Table:
        shingles, offsets = arrays.flatten_lists(cell["shingles"].combine_chunks())
        columns = (cell[name].to_numpy() for name in ("label", "indexed", "probes"))
        links = np.array(
            list(_find_spanning_edges(shingles.to_numpy(), offsets, *columns, ratio)),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"node": links.max(axis=1), "smaller": links.min(axis=1)})

    return _group_shingles_by_cell(cells, members).applyInArrow(
        search_tree, "node long, smaller long"
    )


def _score_candidate_pairs(
    cells: DataFrame, members: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the pairs of probe and indexed members in each cell that meet the threshold, with their `similarity`."""
    link_dtype = np.dtype(
        [("member_a", np.int64), ("member_b", np.int64), ("similarity", np.float64)]
    )

    def score_pairs(cell: pa.Table) -> pa.Table:
        shingles, offsets = arrays.flatten_lists(cell["shingles"].combine_chunks())
        columns = (cell[name].to_numpy() for name in ("member", "indexed", "probes"))
        links = np.fromiter(
            _find_similar_pairs(shingles.to_numpy(), offsets, *columns, ratio),
            link_dtype,
        )
        return pa.table({name: links[name] for name in link_dtype.names})

    return _group_shingles_by_cell(cells, members).applyInArrow(
        score_pairs, "member_a long, member_b long, similarity double"
    )


def _group_shingles_by_cell(cells: DataFrame, members: DataFrame) -> GroupedData:
    flattened = cells.select("*", "cell.*").drop("cell")
    return flattened.join(members.select("member", "shingles"), "member").groupBy(
        "hub", "row", "column"
    )


def _find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    members: np.ndarray,
    indexed: np.ndarray,
    probes: np.ndarray,
    ratio: Fraction,
) -> Iterator[tuple[int, int, float]]:
    """Yield each similar pair of a probe and an indexed set, smaller member id first, with its similarity."""
    vectors = count_vectors(shingles, offsets)
    shingle_sets = np.split(shingles, offsets[1:-1])
    targets = np.flatnonzero(indexed)
    tree = CountTree(vectors[targets])
    unvisited = np.ones(len(members), bool)
    for probe in np.flatnonzero(probes):
        unvisited[probe] = False
        for target in targets[tree.search(vectors[probe], ratio, unvisited[targets])]:
            if (
                similarity := _jaccard_similarity(
                    shingle_sets[probe], shingle_sets[target]
                )
            ) >= ratio:
                yield *sorted((members[probe], members[target])), float(similarity)


def _find_spanning_edges(
    shingles: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    indexed: np.ndarray,
    probes: np.ndarray,
    ratio: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield label pairs forming a spanning forest that connects each probe to every similar indexed set."""
    vectors = count_vectors(shingles, offsets)
    shingle_sets = np.split(shingles, offsets[1:-1])
    targets = np.flatnonzero(indexed)
    tree = CountTree(vectors[targets])
    component = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for probe in np.flatnonzero(probes):
        unvisited[probe] = False
        is_candidate = (unvisited & (component != component[probe]))[targets]
        if not is_candidate.any():
            continue
        for target in targets[tree.search(vectors[probe], ratio, is_candidate)]:
            if (
                component[target] != component[probe]
                and _jaccard_similarity(shingle_sets[probe], shingle_sets[target])
                >= ratio
            ):
                component[component == component[target]] = component[probe]
                yield labels[probe], labels[target]


def _jaccard_similarity(first: np.ndarray, second: np.ndarray) -> Fraction:
    merged = np.sort(np.concatenate((first, second)), kind="stable")
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return Fraction(intersection_size, len(merged) - intersection_size)
