"""Helpers for key sets and feature names."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_list(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def any_null(cols: Iterable[str]) -> Column:
    """True when any of the columns is null."""
    conds = [F.col(c).isNull() for c in cols]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def all_present(cols: Iterable[str]) -> Column:
    conds = [F.col(c).isNotNull() for c in cols]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def null_unless_keys(value: Column, keys: Sequence[str]) -> Column:
    """The value, or null when any key is null: null keys never form a group."""
    return F.when(all_present(keys), value)


def key_suffix(keys: Sequence[str]) -> str:
    return "_".join(keys)


#: A value is busy if it holds more than this share of all rows.
BUSY_SHARE = 0.01


def is_busy(rows: DataFrame, column: str) -> Column:
    """True for null and for every value with more than ``BUSY_SHARE`` of the rows, which one task shouldn't take whole.

    The values are found in one pass without a shuffle; a few less frequent ones may be among them.
    """
    found = [v for v in rows.freqItems([column], BUSY_SHARE).first()[0] if v is not None]
    return F.col(column).isNull() | (F.col(column).isin(found) if found else F.lit(False))


#: So many rows can be sorted several times over in the memory of one task.
ROWS_PER_TASK = 250_000


def dealt(rows: DataFrame, total: int, columns: Sequence[str]) -> DataFrame:
    """The rows dealt by the columns, in parts small enough to be sorted in memory.

    ``total`` is about how many there are. Left to itself, Spark joins parts up to a size
    in compressed bytes, which are many times as large when sorted, and spills them to disk.
    """
    parts = total // ROWS_PER_TASK
    return rows.repartition(parts, *columns) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(*columns)
