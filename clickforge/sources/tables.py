"""Typed access to the click logs and ledgers stored as Parquet tables.

Every reader selects columns by name and casts them to the declared types,
so a file with extra columns still reads, and a missing or mistyped declared
column fails loudly instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODE_COLUMNS = ("app", "device", "os", "channel")
BASE_COLUMNS = ("ip", "app", "device", "os", "channel", "click_time")

# Declared column types of the three click logs.
TRAIN_SCHEMA = {
    "ip": "bigint", "app": "int", "device": "int", "os": "int", "channel": "int",
    "click_time": "timestamp", "attributed_time": "timestamp", "is_attributed": "tinyint",
}
TEST_SCHEMA = {
    "click_id": "bigint", "ip": "bigint", "app": "int", "device": "int", "os": "int",
    "channel": "int", "click_time": "timestamp",
}
SUPPLEMENT_SCHEMA = TEST_SCHEMA

DECLARED = {
    "train_clicks": TRAIN_SCHEMA,
    "test_clicks": TEST_SCHEMA,
    "supplement_clicks": SUPPLEMENT_SCHEMA,
}

# Types a declared column may arrive as and still be read without loss.
_COMPATIBLE = {
    "bigint": {"bigint", "int", "smallint", "tinyint"},
    "int": {"int", "smallint", "tinyint"},
    "tinyint": {"tinyint", "boolean"},
    "timestamp": {"timestamp", "timestamp_ntz"},
}


class SchemaError(ValueError):
    """A declared input column is missing or has an incompatible type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_declared(df: DataFrame, declared: dict[str, str], name: str) -> None:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for col, want in declared.items():
        if col not in types:
            raise SchemaError(f"{name}: declared column {col!r} is missing")
        if types[col] not in _COMPATIBLE.get(want, {want}):
            raise SchemaError(f"{name}: column {col!r} is {types[col]}, declared {want}")


def typed(df: DataFrame, declared: dict[str, str], name: str,
          columns: tuple[str, ...] | None = None) -> DataFrame:
    check_declared(df, declared, name)
    cols = columns or tuple(declared)
    return df.select(*[F.col(c).cast(declared[c]).alias(c) for c in cols])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_clicks(spark: SparkSession, base_dir: str, name: str,
                columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one click log with its declared types, optionally a column subset
    (the subset reaches the Parquet scan as the read schema)."""
    declared = DECLARED[name]
    return typed(read_table(spark, base_dir, name), declared, name, columns)


def train_clicks(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_clicks(spark, base_dir, "train_clicks", BASE_COLUMNS + tuple(extra))
