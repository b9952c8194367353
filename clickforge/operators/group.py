"""Whole-group aggregates attached to every row.

A group aggregate is computed with ``groupBy(keys).agg(...)`` and joined back
to the rows on the keys. The aggregation runs map-side first (partial
aggregates), so a key holding a large share of the rows never lands whole in
one task. For the join back, the aggregates of the ``HOT_GROUPS`` largest groups are
broadcast and their rows dealt evenly; the other rows are dealt by key, and none
of those keys holds more than one row in ``HOT_GROUPS``. Rows with a null key get
null: null keys never form a group.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.functions.keys import all_present, any_null, as_list, dealt, is_busy

GROUP_AGGREGATORS = ("count", "sum", "mean", "min", "max", "std", "var", "median",
                     "nunique", "first", "last")
HOT_GROUPS = 1000


@dataclass(frozen=True)
class GroupSpec:
    """One output column: ``aggregator`` over ``column`` (None: rows)."""
    name: str
    aggregator: str
    column: str | None = None


def _agg_expr(spec: GroupSpec, order_col: str | None) -> Column:
    agg, col = spec.aggregator, spec.column
    if agg not in GROUP_AGGREGATORS:
        raise ValueError(f"unknown aggregator {agg!r}")
    if agg == "count":
        return F.count(F.lit(1)) if col is None else F.count(F.col(col))
    if col is None:
        raise ValueError(f"aggregator {agg!r} needs a column")
    c = F.col(col)
    if agg == "sum":
        return F.sum(c)
    if agg == "mean":
        return F.avg(c)
    if agg == "min":
        return F.min(c)
    if agg == "max":
        return F.max(c)
    if agg == "std":
        return F.stddev_samp(c)
    if agg == "var":
        return F.var_samp(c)
    if agg == "nunique":
        return F.count_distinct(c)
    if agg in ("first", "last"):
        if order_col is None:
            raise ValueError(f"aggregator {agg!r} needs an order column")
        order = F.when(c.isNotNull(), F.col(order_col))
        return F.min_by(c, order) if agg == "first" else F.max_by(c, order)
    raise AssertionError(agg)


def _median_table(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Exact median per group from a value histogram.

    ``groupBy(keys, value).count()`` is aggregated map-side, so its size is
    bounded by the number of distinct values per group rather than rows; the
    running count over the histogram then locates the middle values.
    """
    hist = (df.where(all_present(keys) & F.col(column).isNotNull())
            .groupBy(*keys, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_v")
    hist = (hist.withColumn("_hi", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_tot", F.sum("_n").over(Window.partitionBy(*keys))))
    lo_pos = F.floor((F.col("_tot") + 1) / 2)
    hi_pos = F.ceil((F.col("_tot") + 1) / 2)
    lo_hit = (F.col("_hi") - F.col("_n") < lo_pos) & (F.col("_hi") >= lo_pos)
    hi_hit = (F.col("_hi") - F.col("_n") < hi_pos) & (F.col("_hi") >= hi_pos)
    return (hist.groupBy(*keys)
            .agg(((F.max(F.when(lo_hit, F.col("_v"))).cast("double")
                   + F.max(F.when(hi_hit, F.col("_v"))).cast("double")) / 2).alias(name)))


def group_stats(df: DataFrame, keys: Sequence[str], specs: Sequence[GroupSpec],
                order_col: str | None = None) -> DataFrame:
    """One row per non-null key combination with the requested aggregates."""
    keys = as_list(keys)
    plain = [s for s in specs if s.aggregator != "median"]
    medians = [s for s in specs if s.aggregator == "median"]
    keyed = df.where(all_present(keys))
    out = None
    if plain:
        out = keyed.groupBy(*keys).agg(*[_agg_expr(s, order_col).alias(s.name) for s in plain])
    for s in medians:
        if s.column is None:
            raise ValueError("median needs a column")
        m = _median_table(keyed, keys, s.column, s.name)
        out = m if out is None else out.join(m, keys, "full")
    return out


def attach_group_stats(df: DataFrame, keys: Sequence[str], specs: Sequence[GroupSpec],
                       order_col: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Every row of ``df`` with the aggregates of its key group (null for a
    null key). Counts of an empty selection stay counts: a group always has
    at least the row itself. Where ``df`` already holds computed columns,
    ``source`` should be the same rows without them, to be aggregated."""
    keys = as_list(keys)
    names = [s.name for s in specs]
    stats = group_stats(df if source is None else source, keys, [*specs, GroupSpec("_rows", "count")], order_col)
    hot = (stats.orderBy(F.desc("_rows"), *keys).limit(HOT_GROUPS)
           .select(*keys, F.struct(*names).alias("_hot")))
    # Not a constant: the join would no longer deal rows by it.
    part = F.pmod(F.xxhash64(*keys), F.lit(1 << 20))
    rest = stats.select(*keys, part.alias("_part"), F.struct(*names).alias("_rest"))
    # Rows that need no join by key match no part of it and spread over all tasks.
    settled = F.col("_hot").isNotNull() | any_null(keys)
    spread = F.when(settled, -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20))).otherwise(part)
    rows = df.join(F.broadcast(hot), on=keys, how="left").withColumn("_part", spread)
    return (rows.join(rest, on=[*keys, "_part"], how="left")
            .select(*keys, *[c for c in df.columns if c not in keys],
                    *[F.coalesce(F.col("_hot")[n], F.col("_rest")[n]).alias(n) for n in names]))


def attach_counts(df: DataFrame, wanted: Mapping[str, Sequence[str]]) -> DataFrame:
    """Every row of ``df`` with the size of each of its key groups, by column name (null for a null key).

    All key sets must have the first key in common. Rows are dealt once, by the keys that
    the sets share, and counted there; only those of busy values are joined with their counts.
    """
    sets = [as_list(keys) for keys in wanted.values()]
    if len({keys[0] for keys in sets}) > 1:
        raise ValueError("key sets need the same first key")
    busy = is_busy(df, sets[0][0])
    rows = dealt(df.where(~busy), df.count(), [c for c in sets[0] if all(c in keys for keys in sets)])
    source = hot = df.where(busy)
    for name, keys in zip(wanted, sets, strict=True):
        size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        rows = rows.withColumn(name, F.when(all_present(keys), size))
        hot = attach_group_stats(hot, keys, [GroupSpec(name, "count")], source=source)
    return rows.select(*df.columns, *wanted).unionByName(hot)
