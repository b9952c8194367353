"""Trailing time-window aggregates attached to every row.

For a row at epoch second ``t`` the frame holds the rows of its key group
with time in ``(t - D, t]`` that come at or before it in the group order
``(t, *order_cols)``: a row exactly ``D`` seconds old is out, and so is a
later row of the same second.

All windows that share a key column are computed after one shuffle by it. Only
the rows of a busy value are dealt by time as well, in slices as long as the longest
window; each slice also gets the rows of the one before it, as far as frames reach.

Every frame is put together in linear time, however many rows it holds. A count is the
row's place in its group less the rows that are too old. For other aggregates, time is cut
into blocks of one window's length. A frame is then the end of one block, summed up
backwards, and the beginning of the next, summed up forwards. A median needs the values
themselves, which are kept in order while the rows go by.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from dataclasses import dataclass
from typing import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.functions.keys import all_present, as_list, dealt, is_busy
from clickforge.functions.time import epoch_seconds

TRAILING_AGGREGATORS = ("count", "sum", "mean", "min", "max", "var", "std", "median")


@dataclass(frozen=True)
class TrailingSpec:
    """One output column: ``aggregator`` over ``column`` (None: rows)."""
    name: str
    aggregator: str
    column: str | None = None


@dataclass(frozen=True)
class TrailingWindow:
    """Output columns over the last ``seconds`` of one key group."""
    keys: Sequence[str]
    seconds: int
    specs: Sequence[TrailingSpec]


@dataclass(frozen=True)
class _Part:
    """A mergeable aggregate of a value, by which a frame is put together."""
    name: str
    kind: str
    value: Column

    def total(self) -> Column:
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](self.value)

    @property
    def counts(self) -> bool:
        return self.name.startswith("_n_")

    def merged(self, a: Column, b: Column) -> Column:
        if self.kind == "sum":
            return F.coalesce(a + b, a, b)
        return (F.least if self.kind == "min" else F.greatest)(a, b)


def _parts(specs: Sequence[TrailingSpec], centres: dict[str, float]) -> list[_Part]:
    found: dict[str, _Part] = {}
    for s in specs:
        c = F.lit(1) if s.column is None else F.col(s.column)
        wanted = {"count": ["n"], "mean": ["n", "s"], "sum": ["s"], "var": ["n", "d", "q"], "std": ["n", "d", "q"],
                  "min": ["min"], "max": ["max"], "median": []}[s.aggregator]
        apart = c.cast("double") - centres.get(s.column, 0.0)
        values = {"n": ("sum", F.when(c.isNotNull(), 1).otherwise(0)), "s": ("sum", c), "d": ("sum", apart), "q": ("sum", apart * apart),
                  "min": ("min", c), "max": ("max", c)}
        for w in wanted:
            name = f"_{w}_{s.column or ''}"
            found[name] = _Part(name, *values[w])
    return list(found.values())


def _value(spec: TrailingSpec) -> Column:
    """The aggregate from its merged parts."""
    def part(kind: str) -> Column:
        return F.col(f"_{kind}_{spec.column or ''}")

    agg = spec.aggregator
    if agg == "count":
        return part("n")
    if agg == "mean":
        return F.when(part("n") > 0, part("s").cast("double") / part("n"))
    if agg in ("var", "std"):
        var = F.greatest((part("q") - part("d") * part("d") / part("n")) / (part("n") - 1), F.lit(0.0))
        return F.when(part("n") > 1, var if agg == "var" else F.sqrt(var))
    return part({"sum": "s"}.get(agg, agg))


class _Frame:
    """The values of the last ``width`` seconds in order; those that are not numbers come last."""

    def __init__(self, width: int):
        self.width, self.rows, self.values, self.odd = width, deque(), [], 0

    def clear(self) -> None:
        self.rows.clear()
        self.values.clear()
        self.odd = 0

    def median(self, t: int, value: float | None) -> float | None:
        """Takes in the next row and gives the median up to it."""
        rows, values = self.rows, self.values
        while rows and rows[0][0] <= t - self.width:
            old = rows.popleft()[1]
            if old == old:
                del values[bisect_left(values, old)]
            else:
                self.odd -= 1
        if value is not None:
            rows.append((t, value))
            if value == value:
                insort(values, value)
            else:
                self.odd += 1
        n = len(rows)
        if not n:
            return None
        if n // 2 >= len(values):
            return float("nan")
        return float(values[n // 2]) if n % 2 else (float(values[n // 2 - 1]) + float(values[n // 2])) / 2


def _with_median(rows: DataFrame, keys: list[str], column: str, width: int, order_cols: Sequence[str]) -> DataFrame:
    """Adds the median of each row's frame. Rows go by in order, and only one frame is held at a time."""
    name, group = f"_median_{column}", Window.partitionBy(*keys, "_slice").orderBy("_t", *order_cols)
    ordered = (rows.withColumn("_first", F.row_number().over(group) == 1)
               .withColumn("_v", F.when(all_present([*keys, "_t"]), F.col(column))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = _Frame(width)
        for batch in batches:
            found = []
            for first, t, value in zip(*(batch.column(c).to_pylist() for c in ("_first", "_t", "_v")), strict=True):
                if first:
                    frame.clear()
                found.append(None if t is None else frame.median(t, value))
            kept = [c for c in batch.schema.names if c not in ("_first", "_v")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.float64())], [*kept, name])

    return ordered.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(name, T.DoubleType())]))


def _with_window(rows: DataFrame, window: TrailingWindow, centres: dict[str, float], order_cols: Sequence[str]) -> DataFrame:
    """Adds the window's columns to rows that are dealt by some of its keys and ``_slice``."""
    keys, width, specs = as_list(window.keys), int(window.seconds), window.specs
    names = [*rows.columns, *[s.name for s in specs if s.name not in rows.columns]]
    parts, group = _parts(specs, centres), Window.partitionBy(*keys, "_slice")
    counts, others = [p for p in parts if p.counts], [p for p in parts if not p.counts]
    if others:
        rows = rows.withColumn("_block", F.floor(F.col("_t") / width))
        block = Window.partitionBy(*keys, "_slice", "_block")
        # The end of a block from each second on; a row takes it from the oldest second of its frame.
        rest = F.struct("_block", *[p.total().over(block.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, 0)).alias(p.name) for p in others])
        oldest = group.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, width - 1)
        rows = rows.withColumn("_rest", rest).withColumn("_rest", F.last("_rest").over(oldest))
        before = F.col("_rest._block") < F.col("_block")
        upto = block.orderBy("_t", *order_cols).rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns({p.name: p.merged(p.total().over(upto), F.when(before, F.col(f"_rest.{p.name}"))) for p in others})
    if counts:
        upto = group.orderBy("_t", *order_cols).rowsBetween(Window.unboundedPreceding, 0)
        old = group.orderBy("_t").rangeBetween(Window.unboundedPreceding, -width)
        rows = rows.withColumns({p.name: p.total().over(upto) for p in counts})
        rows = rows.withColumns({p.name: F.col(p.name) - F.coalesce(p.total().over(old), F.lit(0)) for p in counts})
    for column in sorted({s.column for s in specs if s.aggregator == "median"}):
        rows = _with_median(rows, keys, column, width, order_cols)
    return rows.withColumns({s.name: F.when(all_present([*keys, "_t"]), _value(s)) for s in specs}).select(*names)


def trailing_windows(df: DataFrame, windows: Sequence[TrailingWindow], time_col: str, order_cols: Sequence[str] = ()) -> DataFrame:
    """Every row of ``df`` with the columns of all windows (null for a null key).

    Windows with the same first key share one shuffle of the rows.
    """
    for w in windows:
        if int(w.seconds) <= 0:
            raise ValueError("window_seconds must be positive")
        for s in w.specs:
            if s.aggregator not in TRAILING_AGGREGATORS:
                raise ValueError(f"unknown trailing aggregator {s.aggregator!r}")
            if s.column is None and s.aggregator != "count":
                raise ValueError(f"aggregator {s.aggregator!r} needs a column")
    # Squares lose digits unless values are taken from near their mean.
    spread = sorted({s.column for w in windows for s in w.specs if s.aggregator in ("var", "std")})
    means = df.agg(*[F.avg(c) for c in spread]).first() if spread else ()
    centres = {c: float(mean or 0) for c, mean in zip(spread, means, strict=True)}
    out, total = df, df.count()
    for key in dict.fromkeys(as_list(w.keys)[0] for w in windows):
        own = [w for w in windows if as_list(w.keys)[0] == key]
        shared = [c for c in as_list(own[0].keys) if all(c in as_list(w.keys) for w in own)]
        longest = max(int(w.seconds) for w in own)
        home = F.when(F.col("_busy"), F.floor(epoch_seconds(time_col) / longest)).otherwise(0)
        rows = (out.withColumn("_busy", is_busy(df, key)).withColumn("_slice", home)
                .withColumn("_slice", F.explode(F.when(F.col("_busy") & F.col(key).isNotNull() & F.col("_slice").isNotNull(),
                                                       F.array(F.col("_slice"), F.col("_slice") + 1)).otherwise(F.array("_slice")))))
        rows = dealt(rows, total, [*shared, "_slice"]).withColumn("_t", epoch_seconds(time_col))
        for w in own:
            rows = _with_window(rows, w, centres, order_cols)
        out = rows.where(F.col("_slice").eqNullSafe(home)).drop("_busy", "_slice", "_t")
    return out


def trailing_aggregates(df: DataFrame, keys: Sequence[str], time_col: str, window_seconds: int, specs: Sequence[TrailingSpec],
                        order_cols: Sequence[str] = ()) -> DataFrame:
    """Every row of ``df`` with the requested trailing aggregates over one window."""
    return trailing_windows(df, [TrailingWindow(keys, window_seconds, specs)], time_col, order_cols)
