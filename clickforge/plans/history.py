"""What a key's earlier clicks led to: download totals that never see the present.

Rows are dealt once, by slices of time, and every key adds up its labels within each
slice. What a key had before a slice comes as one more row of that slice, which holds
nothing but this key and its totals. So no task takes all rows of one key, and the rows
are never joined.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.functions.keys import all_present
from clickforge.functions.time import epoch_seconds
from clickforge.plans.timeline import timeline
from clickforge.plans.timeline_sql import BUILD_TIMELINE_SQL

SLICE_SECONDS = 600
HISTORY_KEYS = ("ip", "app", "device", "os", "channel")

_TOTALS_SQL = ",\n       ".join(f"""CASE WHEN {k} IS NOT NULL THEN coalesce(sum(CAST(is_attributed AS INTEGER)) OVER by_{k}, 0) END AS downloads_by_{k},
       CASE WHEN {k} IS NOT NULL THEN sum(CAST(is_attributed AS INTEGER)) OVER by_{k} / count(is_attributed) OVER by_{k} END AS rate_by_{k}"""
                               for k in HISTORY_KEYS)
_WINDOWS_SQL = ", ".join(f"by_{k} AS (PARTITION BY {k} ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)" for k in HISTORY_KEYS)
DOWNLOAD_HISTORY_FEATURES_SQL = f"""
WITH t AS (SELECT *, epoch_us(click_time) // 1000000 AS s FROM ({BUILD_TIMELINE_SQL})
           WHERE is_attributed IS NOT NULL OR click_id IS NOT NULL)
SELECT row_id, {_TOTALS_SQL}
FROM t WINDOW {_WINDOWS_SQL}
"""


def label_history(rows: DataFrame, keys: Sequence[str], label: str, time_col: str, name: str) -> DataFrame:
    """Every row with ``{name}_by_{key}`` and ``rate_by_{key}`` for each of ``keys``.

    They are the number of earlier rows of the key whose boolean ``label`` is true,
    and its share of the earlier rows that have a label: 0 and null if there are
    none. Rows of the same second are not earlier. A null key or time gives nulls.
    """
    def slice_of(time: Column) -> Column:
        return F.floor(time / SLICE_SECONDS)

    t, known, true = epoch_seconds(time_col), F.col(label).isNotNull().cast("long"), F.coalesce(F.col(label), F.lit(False)).cast("long")
    dealt = rows.withColumns({"_slice": slice_of(t), "_known": F.lit(None).cast("long"), "_true": F.lit(None).cast("long")})
    for k in keys:
        earlier = Window.partitionBy(k).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        before = (rows.where(F.col(k).isNotNull()).groupBy(k, slice_of(t).alias("_slice")).agg(F.sum(known).alias("_known"), F.sum(true).alias("_true"))
                  .select(k, "_slice", *[F.sum(c).over(earlier).alias(c) for c in ("_known", "_true")]))
        dealt = dealt.unionByName(before.where(F.col("_known") > 0), allowMissingColumns=True)
    # Totals from before a slice stand a second ahead of its first one.
    carried = F.col("_known").isNotNull()
    out = dealt.repartition("_slice").withColumns({
        "_t": F.when(carried, F.col("_slice") * SLICE_SECONDS - 1).otherwise(t), "_carried": carried,
        "_known": F.coalesce("_known", known), "_true": F.coalesce("_true", true)})
    for k in keys:
        past = Window.partitionBy("_slice", k).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
        out = (out.withColumns({"_all": F.sum("_known").over(past), "_hits": F.sum("_true").over(past)})
               .withColumns({f"{name}_by_{k}": F.when(all_present([k, "_t"]), F.coalesce("_hits", F.lit(0))),
                             f"rate_by_{k}": F.when(all_present([k, "_t"]) & (F.col("_all") > 0), F.col("_hits") / F.col("_all"))}))
    return out.where(~F.col("_carried")).select(*rows.columns, *[f"{kind}_by_{k}" for k in keys for kind in (name, "rate")])


def download_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier downloads by ip, app, device, os and channel, for labelled clicks and clicks to score."""
    rows = (timeline(spark, data_dir).where("is_attributed is not null or click_id is not null")
            .select("row_id", *HISTORY_KEYS, "click_time", "is_attributed"))
    found = label_history(rows, HISTORY_KEYS, "is_attributed", "click_time", "downloads")
    return found.select("row_id", *[f"{kind}_by_{k}" for k in HISTORY_KEYS for kind in ("downloads", "rate")])
