"""Partition safely by untrusted strings, such as tenant IDs or stream names.

Some strings are unsafe as folder names: an overlong ID would fail the write and every retry of the
batch, and an empty string would be read back as null. All such values share the
`UNSAFE_VALUE_MARKER` partition, and the original value is stored in a hidden column.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

UNSAFE_VALUE_MARKER = "~"

# A safe value fits in 255 bytes after escaping and is not Spark's reserved name for the null partition.
_SAFE_VALUE_PATTERN = r"(?!__HIVE_DEFAULT_PARTITION__)[^\x00]{1,56}"


def to_partition_value(value: str) -> str:
    """Return `value` if it is a safe partition value, otherwise `UNSAFE_VALUE_MARKER`."""
    return value if re.fullmatch(_SAFE_VALUE_PATTERN, value) else UNSAFE_VALUE_MARKER


def encode_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace unsafe values in the string partition `columns` with the marker, keeping the originals in hidden columns."""
    for name in columns:
        is_safe = F.col(name).rlike(rf"\A{_SAFE_VALUE_PATTERN}\z") & (
            F.col(name) != UNSAFE_VALUE_MARKER
        )
        encoded_cols = {
            _raw_value_column(name): F.when(~is_safe, F.col(name)),
            name: F.when(is_safe, F.col(name)).otherwise(UNSAFE_VALUE_MARKER),
        }
        df = df.withColumns(encoded_cols)
    return df


def get_storage_schema(schema: StructType, columns: Sequence[str]) -> StructType:
    """Return the read schema for encoded rows: `schema` plus a hidden raw-value column for each of `columns`."""
    return StructType(
        [
            *schema,
            *(StructField(_raw_value_column(name), StringType()) for name in columns),
        ]
    )


def decode_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `encode_partition_values`. Safe values use a separate union branch to preserve partition pruning."""
    for name in columns:
        is_encoded = F.col(name) == UNSAFE_VALUE_MARKER
        decoded_df = df.filter(is_encoded).withColumn(
            name, F.col(_raw_value_column(name))
        )
        # Keep the decoded branch first: Spark bases dynamic partition pruning on a union's first branch,
        # and this branch must not be pruned by join keys.
        df = decoded_df.unionByName(df.filter(~is_encoded)).drop(
            _raw_value_column(name)
        )
    return df


def _raw_value_column(column: str) -> str:
    return f"_unfit_{column}"
