"""Time to the n-th next or previous row of the same key group.

Rows of a group are ordered by ``(t, *order_cols)``. ``offset = -n`` looks at
the n-th next row and ``offset = n`` at the n-th previous one. The default
encoding is ``(t_neighbour - t) + 10``, or 0 when there is no such neighbour;
``encoding='raw'`` gives the signed difference, or null.

A neighbour is in the same second or in one of the next ``n`` occupied seconds.
Each key group therefore gets a list of its occupied seconds with their numbers
of rows, which is as long as the log's time span at most, however many rows the
group has. Rows are dealt by key and second and ranked only among those of their
own second, so one busy hour of one key runs in many tasks.

That is only needed for busy keys. Where several deltas are wanted, all other rows are
dealt once, by the key columns that the deltas share, and look at their neighbours there.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.functions.keys import all_present, as_list, dealt, is_busy
from clickforge.functions.time import epoch_seconds

MISSING_SHIFT = 10


@dataclass(frozen=True)
class Neighbour:
    """One output column: the delta to the row ``offset`` places away in its key group."""
    name: str
    keys: Sequence[str]
    offset: int


def neighbour_deltas(df: DataFrame, wanted: Sequence[Neighbour], time_col: str, order_cols: Sequence[str] = ()) -> DataFrame:
    """Every row of ``df`` with all wanted deltas; those with the same first key share one shuffle of the rows."""
    out, total = df, df.count()
    for key in dict.fromkeys(as_list(w.keys)[0] for w in wanted):
        own = [w for w in wanted if as_list(w.keys)[0] == key]
        shared = [c for c in as_list(own[0].keys) if all(c in as_list(w.keys) for w in own)]
        busy = is_busy(df, key)
        rows = dealt(out.where(~busy), total, shared).withColumn("_t", epoch_seconds(time_col))
        source = hot = out.where(busy)
        for w in own:
            if w.offset == 0:
                raise ValueError("offset must be non-zero")
            place = Window.partitionBy(*w.keys).orderBy("_t", *order_cols)
            value = F.coalesce(F.lag("_t", w.offset).over(place) - F.col("_t"), F.lit(-MISSING_SHIFT)) + MISSING_SHIFT
            rows = rows.withColumn(w.name, F.when(all_present([*w.keys, "_t"]), value))
            hot = neighbour_delta(hot, w.keys, time_col, w.offset, w.name, order_cols, source=source)
        out = rows.drop("_t").unionByName(hot)
    return out


def neighbour_delta(df: DataFrame, keys: Sequence[str], time_col: str, offset: int, name: str, order_cols: Sequence[str] = (),
                    encoding: str = "shifted", source: DataFrame | None = None) -> DataFrame:
    """Every row of ``df`` with column ``name``: the delta to its neighbour.

    Where ``df`` already holds computed columns, ``source`` should be the same
    rows without them: occupied seconds are then looked up in it, and the plan
    grows by the same amount with every delta.
    """
    keys = as_list(keys)
    if offset == 0:
        raise ValueError("offset must be non-zero")
    if encoding not in ("shifted", "raw"):
        raise ValueError(f"unknown encoding {encoding!r}")
    n, forward = abs(int(offset)), offset < 0

    def ordered(column: str) -> Column:
        return F.col(column).asc_nulls_first() if forward else F.col(column).desc_nulls_last()

    seconds = ((df if source is None else source).where(all_present(keys)).groupBy(*keys, epoch_seconds(time_col).alias("_t"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    by_time = Window.partitionBy(*keys).orderBy(ordered("_t"))
    following = seconds.select(*keys, "_t", "_rows", *[F.lead(c, i).over(by_time).alias(f"{c}{i}") for c in ("_t", "_rows") for i in range(1, n + 1)])

    def beyond(place: int) -> Column:
        """The time of the row that comes so many places after this second."""
        seen, found = F.lit(0), []
        for i in range(1, n + 1):
            seen = seen + F.col(f"_rows{i}")
            found.append(F.when(seen >= place, F.col(f"_t{i}")))
        return F.coalesce(*found)

    following = following.select(*keys, "_t", "_rows", F.array(*[beyond(i) for i in range(1, n + 1)]).alias("_beyond"))
    rank = F.row_number().over(Window.partitionBy(*keys, "_t").orderBy(*[ordered(c) for c in order_cols or ["_t"]]))
    rows = df.withColumn("_t", epoch_seconds(time_col)).join(following, [*keys, "_t"], "left").withColumn("_left", F.col("_rows") - rank)
    neighbour = F.when(F.col("_left") >= n, F.col("_t")).otherwise(F.get("_beyond", (F.lit(n - 1) - F.col("_left")).cast("int")))
    value = neighbour - F.col("_t")
    if encoding == "shifted":
        value = F.coalesce(value, F.lit(-MISSING_SHIFT)) + MISSING_SHIFT
    out = rows.withColumn(name, F.when(all_present([*keys, "_t"]), value))
    return out.select(*df.columns, *([] if name in df.columns else [name]))


def delta_name(keys: Sequence[str], offset: int) -> str:
    kind = "next_click" if offset < 0 else "previous_click"
    return f"{kind}_by_{'_'.join(as_list(keys))}"
