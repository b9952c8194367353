"""Reports on how the click log is spread over keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.time import epoch_seconds
from clickforge.sources.tables import read_clicks

HOT_KEY_REPORT_SQL = """
WITH hours AS (SELECT ip, time_bucket(INTERVAL 1 hour, click_time) AS hour_start FROM train_clicks)
SELECT CASE WHEN grouping(hour_start) = 1 THEN 'ip' ELSE 'ip_hour' END AS level, ip, hour_start,
       count(*) AS rows, count(*) / (SELECT count(*) FROM train_clicks) AS share
FROM hours GROUP BY GROUPING SETS ((ip), (ip, hour_start))
"""


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of the labelled log of each ip, and of each ip in each UTC hour.

    Shows which keys load a task, and whether an hour is short enough to split
    them. A null ip is reported like any other.
    """
    clicks = read_clicks(spark, data_dir, "train_clicks", ("ip", "click_time"))
    hours = clicks.select("ip", F.timestamp_seconds(F.floor(epoch_seconds("click_time") / 3600) * 3600).alias("hour_start"))
    rows = hours.groupingSets([["ip"], ["ip", "hour_start"]], "ip", "hour_start").agg(
        F.when(F.grouping("hour_start") == 1, "ip").otherwise("ip_hour").alias("level"), F.count(F.lit(1)).alias("rows"))
    total = clicks.agg(F.count(F.lit(1))).scalar()
    return rows.select("level", "ip", "hour_start", "rows", (F.col("rows") / total).alias("share"))


CHANNEL_FRAUD_REPORT_SQL = """
WITH rates AS (SELECT app, avg(CASE WHEN is_attributed = 1 THEN 1.0 ELSE 0.0 END) AS rate FROM train_clicks GROUP BY app),
ips AS (SELECT channel, max(n) AS most FROM (SELECT channel, ip, count(*) AS n FROM train_clicks WHERE ip IS NOT NULL
                                             GROUP BY channel, ip) GROUP BY channel)
SELECT c.channel, count(*) AS clicks, count(DISTINCT c.ip) AS ips, count(*) FILTER (c.is_attributed = 1) AS downloads,
       sum(r.rate) AS expected_downloads, coalesce(any_value(i.most), 0) / count(*) AS top_ip_share
FROM train_clicks c JOIN rates r ON r.app = c.app LEFT JOIN ips i ON i.channel = c.channel
WHERE c.channel IS NOT NULL GROUP BY c.channel
"""


def channel_quality(clicks: DataFrame) -> DataFrame:
    """Per channel: its clicks and downloads, and the downloads that the same apps would
    have brought at their average rate; a channel far below that is paid for clicks
    that lead nowhere. ``top_ip_share`` shows whether one address makes most of them.

    Clicks are first counted per (channel, ip) and per (channel, app), so that no
    task sees all clicks of a channel.
    """
    by_app = clicks.groupBy("channel", "app").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_attributed") == 1).alias("downloads"))
    rates = by_app.groupBy("app").agg((F.sum("downloads") / F.sum("n")).alias("rate"))
    brought = (by_app.where(F.col("channel").isNotNull()).join(rates, "app").groupBy("channel")
               .agg(F.sum("downloads").alias("downloads"), F.sum(F.col("n") * F.col("rate")).alias("expected_downloads")))
    ips = (clicks.where(F.col("channel").isNotNull()).groupBy("channel", "ip").agg(F.count(F.lit(1)).alias("n")).groupBy("channel")
           .agg(F.sum("n").alias("clicks"), F.count("ip").alias("ips"),
                F.coalesce(F.max(F.when(F.col("ip").isNotNull(), F.col("n"))), F.lit(0)).alias("most")))
    return ips.join(brought, "channel").select("channel", "clicks", "ips", "downloads", "expected_downloads",
                                               (F.col("most") / F.col("clicks")).alias("top_ip_share"))


def channel_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads of each advertising channel against what its apps bring elsewhere."""
    return channel_quality(read_clicks(spark, data_dir, "train_clicks", ("ip", "app", "channel", "is_attributed")))
