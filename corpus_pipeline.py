"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
contains the `documents`, `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import bpe
from clickloom.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    replace_text,
    sanitized_text,
)
from clickloom.llm.credentials import find_secrets
from clickloom.llm.decontamination import find_contamination
from clickloom.llm.jaccard import drop_near_duplicates
from clickloom.llm.quality import score_quality
from clickloom.llm.queries import DECISION_SCORE, build_quality_model
from clickloom.runtime import materialize, scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    scored_docs = score_quality(
        docs.select(DOCUMENT_COLUMNS), build_quality_model(spark, sf_dir)
    )
    return scored_docs.filter(F.col("quality_score") >= DECISION_SCORE).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Texts with no words are not grouped."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap a benchmark item. Rows with null or empty text are kept."""
    flagged_docs = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update `n_chars`. All rows are kept, and null text stays null."""
    scanned_docs = find_secrets(docs.select(DOCUMENT_COLUMNS))
    return replace_text(scanned_docs, F.col("redacted_text")).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the text). Null text has no tokens."""
    return bpe.encode_and_decode(
        docs.select(DOCUMENT_COLUMNS), bpe.load_vocabulary()
    ).select(
        *DOCUMENT_COLUMNS,
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == sanitized_text()).alias("round_trips"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
