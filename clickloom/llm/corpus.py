"""Corpus table schemas and helpers for adding operator results to document rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}
DOCUMENT_COLUMNS = [
    field.split()[0] for field in TABLE_SCHEMAS["documents"].split(", ")
]

# The composite key of a document within an operator: its id, plus a hash of its text in case of duplicate ids.
DOC_KEY = ["id", "version"]
# Substituted for a null `doc_id`.
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir` using its schema in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and sanitized `text` of every row."""
    return docs.select(
        *(column.alias(name) for name, column in zip(DOC_KEY, doc_key_columns())),
        sanitized_text().alias("text"),
    )


def doc_key_columns() -> list[Column]:
    """Return the column expressions that compute `DOC_KEY`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        F.xxhash64(F.col("text").cast("string")),
    ]


def add_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns."""
    temp_name = _unique_column_name(docs, "result")
    df = docs.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: df[temp_name][field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_struct: Callable[[Mapping[str, Column]], Column],
) -> DataFrame:
    """Left join `results` on `DOC_KEY` and add the fields of the struct returned by `build_struct`.

    `results` must have at most one row per key. `build_struct` receives its columns by name, with
    non-key columns null for unmatched documents.
    """
    aliases = {
        column: _unique_column_name(docs, f"found_{column}")
        for column in results.columns
    }
    join_keys = [aliases[column] for column in DOC_KEY]
    joined = docs.withColumns(dict(zip(join_keys, doc_key_columns()))).join(
        results.toDF(*aliases.values()), join_keys, "left"
    )
    return add_struct_fields(
        joined,
        build_struct({column: F.col(alias) for column, alias in aliases.items()}),
    ).drop(*aliases.values())


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` with `new_text` and recompute `n_chars` for rows whose text changed."""
    n_chars = F.when(new_text.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(
        F.length(new_text)
    )
    return docs.withColumns({"text": new_text, "n_chars": n_chars})


def _unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
