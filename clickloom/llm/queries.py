"""Queries that run each operator on a data directory with standard parameters and return per-document metrics.

Texts, token ids and span lists are reported as SHA-256 digests to make runs easy to compare.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import bpe, credentials, pii, quality, spans, toxicity
from clickloom.llm.corpus import read_corpus_table, sanitized_text
from clickloom.llm.decontamination import find_contamination
from clickloom.llm.jaccard import group_near_duplicates
from clickloom.llm.linear import LinearModel
from clickloom.llm.substring_dedup import remove_repeated_words
from clickloom.llm.suffix_dedup import remove_repeated_bytes

# Decision threshold: classifiers predict label 1 at or above this score.
DECISION_SCORE = 0.5


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir), bpe.load_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication metrics after removing all repeated 200-byte substrings."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
WITH docs AS (SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents),
bytes AS (
    SELECT doc_id, place, hex(data[place:place]) AS byte,
           if(place + 199 <= n_bytes, md5_number(data[place:place + 199]), NULL) AS content
    FROM (SELECT *, unnest(range(1, n_bytes + 1)) AS place FROM docs)),
counted AS (SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM bytes),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone FROM counted),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM docs LEFT JOIN runs USING (doc_id) GROUP BY ALL
"""


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication metrics after removing 13-word sequences found in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\t-\r ](?:[\t-\r ]++|(?<! ))", " ")
    )
    return remove_repeated_words(
        read_corpus_table(spark, data_dir), min_words=13
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place DESC ROWS 12 PRECEDING) AS content FROM placed),
counted AS (SELECT *, len(content) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 4-word shingles and Jaccard similarity of at least 0.85."""
    grouped = group_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS folded,
           regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
held AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY 1, 2, a.n_shingles, b.n_shingles HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (SELECT doc_id, doc_id AS origin FROM docs UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def build_quality_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the quality classifier on a data directory, holding out a third of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return quality.train_quality_model(read_corpus_table(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality.score_quality(
        read_corpus_table(spark, data_dir), build_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, "quality_score", _is_quality_holdout())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out a fifth of the documents from training."""
    is_holdout = _assign_fold(5) == 0
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    positives = labels.filter(F.col("toxic") == 1)
    model = toxicity.train_toxicity_model(
        docs.filter(~is_holdout), positives, toxicity.estimate_prior(labels)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), "toxicity_score", is_holdout
    )


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and longest overlap in words."""
    annotated = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_distinct("overlaps.item_id")
    max_overlap = F.array_max(
        F.transform("overlaps", lambda overlap: overlap["end"] - overlap["start"])
    )
    return annotated.select(
        "doc_id",
        "contaminated",
        F.size(item_ids).cast("long").alias("n_items"),
        F.zeroifnull(max_overlap).alias("overlap_words"),
        F.array_join(item_ids, ",").alias("item_ids"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    return _build_span_report(
        pii.find_pii(read_corpus_table(spark, data_dir)), "pii", pii.BASE_KINDS
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the base kinds."""
    return _build_span_report(
        credentials.find_secrets(read_corpus_table(spark, data_dir)),
        "secrets",
        credentials.BASE_KINDS,
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(3) == 1


def _select_predictions(scored: DataFrame, score: str, is_holdout: Column) -> DataFrame:
    predicted = (F.col(score) >= DECISION_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), F.col(score).alias("score"), predicted
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _build_span_report(
    found: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    return found.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(found[spans_col], kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_by_kind(found[spans_col], *base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(found[spans_col]).alias("spans"),
    )
