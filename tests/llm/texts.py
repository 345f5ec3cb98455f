"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "é",
    "ño",
    "zu",
    "bri",
    "ol",
    "ß",
    "語",
    "pe",
    "dra",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\v\f",
    "x",
    "two words",
    "\x00",
    "😀 emoji 😀",
    "no break space \x85 \x1c",
]


def make_prose(rng: random.Random, word_count: int) -> str:
    """Generate random text from a vocabulary large enough to make accidental n-gram repeats unlikely."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return `text` with `count` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_doc_ids(texts: Iterable[str | None]) -> list[Document]:
    return list(enumerate(texts))


def make_docs_df(
    spark: SparkSession, rows: list[Document], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and with `output_columns`."""
    column_names = [
        "id",
        "version",
        "start",
        "result",
        "found_id",
        "FOUND_SPANS",
        "spans",
        "first",
        "label",
        *output_columns,
    ]
    return docs_df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def assert_rows_preserved(result_rows: list, input_rows: list[Document]) -> None:
    """Assert that each input row is returned exactly once, with its clashing columns unchanged."""
    assert sorted(map(repr, ((row.doc_id, row.text) for row in result_rows))) == sorted(
        map(repr, input_rows)
    )
    assert {
        (row.id, row.version, row.result, row.found_id, row.FOUND_SPANS)
        for row in result_rows
    } <= {("mine",) * 5}
