"""Arbitrary stateful processing for logic that Spark's built-in streaming operators cannot express.

Each state entry holds a few integers per buffered row, and one timeout. Spark calls Python once per
entry, and each call costs as much as processing thousands of rows. For large batches, keys are therefore
hashed into buckets that share an entry, and the update function processes all keys in a bucket at once.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickloom.streaming.runner import LAST_TIMER, Consumer


class StateUpdate(NamedTuple):
    """An update function's result: `final` rows to emit, `held` rows to keep, and the `wake_at` timeout in epoch ms."""

    final: np.ndarray
    held: np.ndarray
    wake_at: int


# Takes the buffered and new rows of one or more keys, and the watermark in epoch milliseconds.
# The first column of every input and output row is an integer code for its key.
StateUpdateFn = Callable[[np.ndarray, float], StateUpdate]


def with_keyed_state(
    consumer: Consumer,
    df: DataFrame,
    key_column: str,
    update_fn: StateUpdateFn,
    output_columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Apply `update_fn` to each string key with new rows or an expired timeout; return the key and `output_columns`.

    `df` must contain `key_column`, `arrival_ts`, and the non-null BIGINT columns passed to `update_fn`.
    `where` filters the rows as in `Consumer.watermarked`.
    """
    value_columns = df.drop(key_column, "arrival_ts").columns
    num_buckets = consumer.state_groups()

    def update_state(
        group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        key_chunks, value_chunks = [], []
        if state.exists:
            value_chunks.append(
                np.frombuffer(state.get[0], np.int64).reshape(-1, len(value_columns))
            )
            key_chunks.append(
                _decode_keys(*state.get[1:])
                if num_buckets
                else np.array(group_key, object).repeat(len(value_chunks[0]))
            )
        for pdf in () if state.hasTimedOut else pdf_iter:
            value_chunks.append(
                np.column_stack(
                    [pdf[name].to_numpy(np.int64) for name in value_columns]
                )
            )
            key_chunks.append(pdf[key_column].to_numpy(object))
        keys, codes = _factorize_keys(np.concatenate(key_chunks))
        input_rows = np.column_stack((codes, np.concatenate(value_chunks)))
        watermark = state.getCurrentWatermarkMs()
        output_rows, state_rows, timeout_ms = update_fn(
            input_rows, watermark if watermark < LAST_TIMER else np.inf
        )
        if len(state_rows):
            state.update(
                (
                    state_rows[:, 1:].tobytes(),
                    *(_encode_keys(keys, state_rows[:, 0]) if num_buckets else ()),
                )
            )
            state.setTimeoutTimestamp(
                min(max(int(timeout_ms), watermark + 1), LAST_TIMER)
            )
        else:
            state.remove()
        if len(output_rows):
            yield pd.DataFrame(
                {
                    key_column: keys[output_rows[:, 0]],
                    **dict(zip(output_columns, output_rows.T[1:])),
                }
            )

    output_schema = ", ".join(
        [f"{key_column} STRING", *(f"{name} BIGINT" for name in output_columns)]
    )
    df = consumer.watermarked(df, "arrival_ts", where=where)
    if num_buckets:
        grouped = df.withColumn(
            "key_group", F.pmod(F.xxhash64(key_column), F.lit(num_buckets))
        ).groupBy("key_group")
        state_schema = "held BINARY, keys ARRAY<STRING>, owners BINARY"
    else:
        grouped = df.groupBy(key_column)
        state_schema = "held BINARY"
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _factorize_keys(row_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each row's index into them. `pd.factorize` would truncate keys at a NUL."""
    encoded = pa.array(row_keys, pa.large_string()).dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def _encode_keys(keys: np.ndarray, codes: np.ndarray) -> tuple[list[str], bytes]:
    """Return the keys still in use and each row's index into them, serialized as int32 bytes."""
    used_codes, new_codes = np.unique(codes, return_inverse=True)
    return keys[used_codes].tolist(), new_codes.astype(np.int32).tobytes()


def _decode_keys(keys: list[str], code_bytes: bytes) -> np.ndarray:
    return np.array(keys, object)[np.frombuffer(code_bytes, np.int32)]
