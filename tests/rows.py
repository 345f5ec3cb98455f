"""Helpers for building small input tables in tests."""

import itertools
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom import schemas

NOON = datetime(2025, 5, 10, 12, tzinfo=timezone.utc)

_next_seq = itertools.count(1_000_000)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def make_ad_event(
    event_type: str | None, ts: datetime | None = NOON, **fields: object
) -> dict:
    """Build an ad event with default journey keys and no arrival lag; `fields` override the defaults."""
    defaults = {
        "tenant_id": "t",
        "campaign_id": "c",
        "user_id": "u",
        "session_id": "s",
        "arrival_ts": ts or NOON,
    }
    return {
        "seq": next(_next_seq),
        **defaults,
        "event_type": event_type,
        "ts": ts,
        **fields,
    }


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given DDL schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    row_dicts = [
        dict(zip(column_names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts))


def ad_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, schemas.AD_EVENT, rows)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
