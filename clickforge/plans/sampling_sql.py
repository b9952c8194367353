"""Reference SQL (DuckDB dialect) for the sampling and AUC jobs."""

from clickforge.plans.timeline_sql import BUILD_TIMELINE_SQL

CLASS_BALANCE_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE is_attributed = 1) AS positives,
                  count(*) FILTER (WHERE is_attributed = 0) AS negatives FROM train_clicks)
SELECT positives, negatives, 0.2 AS prop,
       greatest(0, CAST(floor(negatives - positives * 4.0) AS BIGINT)) AS negatives_to_drop,
       negatives - greatest(0, CAST(floor(negatives - positives * 4.0) AS BIGINT)) AS negatives_kept
FROM c
"""

# AUC with ties counting one half, from per-score class counts.
_AUC = """
SELECT sum(p + n) AS rows, sum(p) AS positives, sum(n) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN
         sum(p * (below + n / 2.0)) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc
FROM (SELECT s, p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS below
      FROM scores) q
"""

ROC_AUC_SQL = """
WITH v AS (SELECT is_attributed = 1 AS label, count(*) OVER (PARTITION BY app, channel) AS score
           FROM train_clicks WHERE channel IS NOT NULL),
scores AS (SELECT score AS s, count(*) FILTER (WHERE label) AS p, count(*) FILTER (WHERE NOT label) AS n
           FROM v GROUP BY score)
""" + _AUC

FEATURE_AUC_SCREEN_SQL = """
WITH b AS (SELECT *, is_attributed = 1 AS label,
                  CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS count_by_ip,
                  CASE WHEN ip IS NOT NULL AND app IS NOT NULL THEN count(*) OVER (PARTITION BY ip, app) END
                    AS count_by_ip_app
           FROM train_clicks),
long AS (UNPIVOT (SELECT label, CAST(app AS DOUBLE) AS app, CAST(device AS DOUBLE) AS device,
                         CAST(os AS DOUBLE) AS os, CAST(channel AS DOUBLE) AS channel,
                         CAST(count_by_ip AS DOUBLE) AS count_by_ip,
                         CAST(count_by_ip_app AS DOUBLE) AS count_by_ip_app FROM b)
         ON app, device, os, channel, count_by_ip, count_by_ip_app INTO NAME feature VALUE score),
scores AS (SELECT feature, score AS s, count(*) FILTER (WHERE label) AS p,
                  count(*) FILTER (WHERE NOT label) AS n FROM long GROUP BY ALL),
ranked AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY feature ORDER BY s
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
           FROM scores)
SELECT feature, sum(p + n) AS rows, sum(p) AS positives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN
         sum(p * (below + n / 2.0)) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc
FROM ranked GROUP BY feature
"""
