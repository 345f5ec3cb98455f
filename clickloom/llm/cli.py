"""Command-line interface for the corpus operators. Tables and models are passed as Parquet paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom import cli
from clickloom.cli import Command, ArgumentLoader
from clickloom.llm import bpe, jaccard, quality, toxicity
from clickloom.llm.credentials import find_secrets
from clickloom.llm.decontamination import find_contamination
from clickloom.llm.fingerprints import add_fingerprints
from clickloom.llm.linear import Featurizer, LinearModel
from clickloom.llm.pii import find_pii
from clickloom.llm.substring_dedup import remove_repeated_words
from clickloom.llm.suffix_dedup import remove_repeated_bytes


def train_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on `labels` (`doc_id`, `quality`), and give the weights that score-quality takes."""
    return quality.train_quality_model(docs, labels).to_table(docs.sparkSession)


def train_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float) -> DataFrame:
    """Fit a toxicity model on `confirmed` toxic ids (`doc_id`), and give the weights that score-toxicity takes.

    `prior` is the share of `docs` that is toxic.
    """
    return toxicity.train_toxicity_model(docs, confirmed, prior).to_table(
        docs.sparkSession
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """List the pairs of distinct texts whose Jaccard similarity is at least `threshold`."""
    return jaccard.join_similar_documents(docs, shingle_words, threshold).links


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _model_loaders(featurizer: Featurizer) -> dict[str, ArgumentLoader]:
    return {
        "model": lambda spark, path: LinearModel.from_table(
            _read_table(spark, path), featurizer
        )
    }


_DOCS_LOADERS = {"docs": _read_table}
_VOCABULARY_LOADERS = {"vocabulary": lambda _, path: bpe.load_vocabulary(path)}

COMMANDS = {
    "encode": Command(bpe.encode, _DOCS_LOADERS | _VOCABULARY_LOADERS),
    "decode": Command(bpe.decode, {"rows": _read_table} | _VOCABULARY_LOADERS),
    "remove-repeated-bytes": Command(remove_repeated_bytes, _DOCS_LOADERS),
    "remove-repeated-words": Command(remove_repeated_words, _DOCS_LOADERS),
    "train-quality": Command(train_quality, _DOCS_LOADERS | {"labels": _read_table}),
    "score-quality": Command(
        quality.score_quality, _DOCS_LOADERS | _model_loaders(quality.word_ngrams)
    ),
    "similar-pairs": Command(similar_pairs, _DOCS_LOADERS),
    "group-near-duplicates": Command(jaccard.group_near_duplicates, _DOCS_LOADERS),
    "drop-near-duplicates": Command(jaccard.drop_near_duplicates, _DOCS_LOADERS),
    "find-pii": Command(find_pii, _DOCS_LOADERS),
    "train-toxicity": Command(
        train_toxicity, _DOCS_LOADERS | {"confirmed": _read_table}
    ),
    "score-toxicity": Command(
        toxicity.score_toxicity,
        _DOCS_LOADERS | _model_loaders(toxicity.words_and_stems),
    ),
    "find-secrets": Command(find_secrets, _DOCS_LOADERS),
    "find-contamination": Command(
        find_contamination, _DOCS_LOADERS | {"benchmark": _read_table}
    ),
    "fingerprint": Command(add_fingerprints, _DOCS_LOADERS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator selected by the command-line arguments and show or save its result."""
    cli.main(argv, COMMANDS, "clickloom.llm")
