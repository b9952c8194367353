"""Ingestion jobs: typed click table, quarantine report, compact types and
model-ready click tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.time import LOCAL_OFFSET_SECONDS, scoring_block
from clickforge.sources import store
from clickforge.sources.tables import CODE_COLUMNS, read_clicks

CLICK_TABLE_COLUMNS = ("source", "click_id", "ip", "app", "device", "os", "channel", "click_time",
                       "is_attributed")
SOURCES = (("train", "train_clicks"), ("test", "test_clicks"), ("supplement", "supplement_clicks"))

# Local calendar of the logs: three labelled days and the scoring day.
TRAIN_DAYS = ("2026-04-13", "2026-04-15")
SCORING_DAY = "2026-04-17"


def typed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three logs as one typed table with a ``source`` column. Reading
    checks every declared column's presence and type."""
    cols = ("ip", "app", "device", "os", "channel", "click_time")
    parts = []
    for source, table in SOURCES:
        if table == "train_clicks":
            df = read_clicks(spark, data_dir, table, cols + ("is_attributed",))
            df = df.select(F.lit(source).alias("source"), F.lit(None).cast("bigint").alias("click_id"),
                           *cols, (F.col("is_attributed") == 1).alias("is_attributed"))
        else:
            df = read_clicks(spark, data_dir, table, ("click_id",) + cols)
            df = df.select(F.lit(source).alias("source"), "click_id", *cols,
                           F.lit(None).cast("boolean").alias("is_attributed"))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_click_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed click table partitioned by source, record the row
    count per source, and return the table as written."""
    path = store.work_path(spark, data_dir, "clicks")
    store.write_table(typed_clicks(spark, data_dir), path, partition_by=("source",))
    written = spark.read.parquet(path)
    store.write_table(written.groupBy("source").agg(F.count(F.lit(1)).alias("rows")),
                      store.work_path(spark, data_dir, "clicks_row_counts"))
    return written.select(*CLICK_TABLE_COLUMNS)


def _utc_bounds(first_local_day: str, last_local_day: str):
    start = dt.datetime.fromisoformat(first_local_day).replace(tzinfo=dt.timezone.utc)
    end = dt.datetime.fromisoformat(last_local_day).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    off = dt.timedelta(seconds=LOCAL_OFFSET_SECONDS)
    return start - off, end - off


def quarantine(spark: SparkSession, data_dir: str, train_days=TRAIN_DAYS,
               scoring_day: str = SCORING_DAY) -> DataFrame:
    """One row per (click-log row, broken rule).

    Rules: ``null_code`` (a null ip, device, os or channel), ``out_of_span``
    (outside the log's local days), ``off_hours`` (a test click outside the
    scoring blocks) and ``repeat`` (each copy beyond the first of rows equal
    in every column but ``click_id``, within one source). Repeats are found
    by aggregation, not by a window over the copies, so a heavily repeated
    row never gathers in one task: for the id-carrying logs every copy but
    the one with the smallest id is reported; identical train copies are
    regenerated from their count."""
    cols = ("ip", "app", "device", "os", "channel", "click_time")
    t_lo, t_hi = _utc_bounds(*train_days)
    s_lo, s_hi = _utc_bounds(scoring_day, scoring_day)
    out = None
    for source, table in SOURCES:
        is_train = table == "train_clicks"
        extra = ("attributed_time", "is_attributed") if is_train else ()
        df = read_clicks(spark, data_dir, table, (() if is_train else ("click_id",)) + cols + extra)
        if is_train:
            df = df.withColumn("click_id", F.lit(None).cast("bigint"))
        lo, hi = (t_lo, t_hi) if is_train else (s_lo, s_hi)
        ts = F.col("click_time")
        rules = [F.when(F.col("ip").isNull() | F.col("device").isNull() | F.col("os").isNull()
                        | F.col("channel").isNull(), F.lit("null_code")),
                 F.when((ts < F.lit(lo)) | (ts >= F.lit(hi)), F.lit("out_of_span"))]
        if table == "test_clicks":
            rules.append(F.when(scoring_block("click_time").isNull(), F.lit("off_hours")))
        flagged = (df.select(F.lit(source).alias("source"), "click_id", "ip", "app", "click_time",
                             F.explode(F.array_compact(F.array(*rules))).alias("rule")))
        key = list(cols + extra)
        if is_train:
            groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            repeats = groups.select(F.lit(source).alias("source"), F.lit(None).cast("bigint").alias("click_id"),
                                    "ip", "app", "click_time",
                                    F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))
            repeats = repeats.drop("_copy").withColumn("rule", F.lit("repeat"))
        else:
            firsts = (df.groupBy(*key).agg(F.min("click_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") > 1))
            firsts = firsts.select(*[F.col(c).alias(f"_k_{c}") for c in key], "_first")
            joined = df.join(firsts, on=[df[c].eqNullSafe(firsts[f"_k_{c}"]) for c in key], how="inner")
            repeats = (joined.where(F.col("click_id") != F.col("_first"))
                       .select(F.lit(source).alias("source"), "click_id", "ip", "app", "click_time",
                               F.lit("repeat").alias("rule")))
        part = flagged.unionByName(repeats)
        out = part if out is None else out.unionByName(part)
    return out


def validate_click_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine report and return it. The click rows themselves
    pass on unchanged: the report never drops them."""
    path = store.work_path(spark, data_dir, "quarantine")
    store.write_table(quarantine(spark, data_dir), path)
    return spark.read.parquet(path).select("source", "click_id", "ip", "app", "click_time", "rule")


NARROW_TYPES = (("tinyint", -(1 << 7), (1 << 7) - 1), ("smallint", -(1 << 15), (1 << 15) - 1),
                ("int", -(1 << 31), (1 << 31) - 1), ("bigint", -(1 << 63), (1 << 63) - 1))


def type_ranges(df: DataFrame, columns) -> DataFrame:
    """Per column: observed min and max over non-null values and the first
    signed integer type holding both (tinyint when all are null). One
    aggregation pass; the result has one row per column."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("bigint")).alias(f"{c}__min"), F.max(F.col(c).cast("bigint")).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (column, min_value, max_value)")
    choice = None
    for name, lo, hi in NARROW_TYPES:
        cond = F.col("min_value").isNull() | ((F.col("min_value") >= lo) & (F.col("max_value") <= hi))
        choice = F.when(cond, F.lit(name)) if choice is None else choice.when(cond, F.lit(name))
    return long.withColumn("narrow_type", choice)


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick compact integer types, write the narrowed table, and check that
    a reload restores the declared types without changing a value."""
    columns = ["ip", *CODE_COLUMNS, "is_attributed"]
    df = read_clicks(spark, data_dir, "train_clicks", ("ip", *CODE_COLUMNS, "click_time", "is_attributed"))
    ranges = type_ranges(df, columns)
    path = store.work_path(spark, data_dir, "train_clicks_narrow")
    choice = {r["column"]: r["narrow_type"] for r in ranges.collect()}
    store.write_table(df.select(*[F.col(c).cast(choice.get(c, None) or df.schema[c].dataType.simpleString())
                                  .alias(c) for c in df.columns]), path)
    restored = restore_types(spark.read.parquet(path), {f.name: f.dataType.simpleString() for f in df.schema})
    if _fingerprint(restored) != _fingerprint(df):
        raise ValueError(f"the narrowed clicks in {path} differ from those in {data_dir}")
    return ranges.select("column", "min_value", "max_value", "narrow_type")


def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows, and per column the values there are and the sum of their hashes, which also differ by type."""
    return tuple(df.agg(F.count(F.lit(1)), *(F.count(c) for c in df.columns),
                        *(F.sum(F.xxhash64(c).cast("decimal(38,0)")) for c in df.columns)).first())


def restore_types(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Cast narrowed columns back to their declared types."""
    return df.select(*[F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in df.columns])


def table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled clicks with a named target, a named
    submission id and code features with nulls replaced by zero."""
    cols = ("ip", "app", "device", "os", "channel", "click_time")
    train = read_clicks(spark, data_dir, "train_clicks", cols + ("is_attributed",))
    test = read_clicks(spark, data_dir, "test_clicks", ("click_id",) + cols)
    a = train.select((F.col("is_attributed") == 1).alias("target"), F.lit(None).cast("bigint").alias("sub"), *cols)
    b = test.select(F.lit(None).cast("boolean").alias("target"), F.col("click_id").alias("sub"), *cols)
    both = a.unionByName(b)
    return both.fillna(0, subset=["ip", *CODE_COLUMNS]).select("target", "sub", *cols)


def ingest_archives(spark: SparkSession, data_dir: str, archives: list[str]) -> DataFrame:
    """Convert zipped CSV click logs to typed tables, one per archive, once:
    later jobs read the tables, never the archives. Returns the union of
    the written rows."""
    from clickforge.sources.text import ARCHIVE_FIELDS, read_click_archives, typed_archive_rows
    out = None
    for archive in archives:
        # One task reads an archive; all tasks convert and write its rows.
        rows = typed_archive_rows(read_click_archives(spark, [archive]).repartition(*ARCHIVE_FIELDS))
        name = archive.rstrip("/").rsplit("/", 1)[-1].split(".")[0]
        path = store.work_path(spark, data_dir, "archives", name)
        store.write_table(rows, path)
        part = spark.read.parquet(path)
        out = part if out is None else out.unionByName(part)
    return out.select(*CLICK_TABLE_COLUMNS)
