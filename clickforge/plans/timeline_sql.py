"""Reference SQL (DuckDB dialect) for the timeline, ingestion and feature
store jobs, over the ``train_clicks``, ``test_clicks`` and
``supplement_clicks`` views."""

_LOCAL = "make_timestamp(epoch_us(click_time) + 28800000000)"
_BLOCK = f"""CASE WHEN hour({_LOCAL}) IN (12, 13, 14) THEN 1 WHEN hour({_LOCAL}) IN (17, 18, 19) THEN 2
             WHEN hour({_LOCAL}) IN (21, 22, 23) THEN 3 END"""

BLOCK_BOUNDS_SQL = f"""
SELECT CAST({_LOCAL} AS DATE) AS local_date, {_BLOCK} AS block, min(click_time) AS first_click,
       max(click_time) AS last_click, count(*) AS clicks
FROM test_clicks WHERE {_BLOCK} IS NOT NULL GROUP BY ALL
"""

GAP_FILL_SQL = f"""
WITH b AS ({BLOCK_BOUNDS_SQL})
SELECT s.click_id, s.ip, s.app, s.device, s.os, s.channel, s.click_time FROM supplement_clicks s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE s.click_time BETWEEN b.first_click AND b.last_click)
"""

_TIMELINE_ROWS = f"""
SELECT ip, app, device, os, channel, click_time, is_attributed = 1 AS is_attributed,
       CAST(NULL AS BIGINT) AS click_id FROM train_clicks
UNION ALL
SELECT ip, app, device, os, channel, click_time, CAST(NULL AS BOOLEAN), click_id
FROM test_clicks WHERE {_BLOCK} IS NOT NULL
UNION ALL
SELECT ip, app, device, os, channel, click_time, CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT)
FROM ({GAP_FILL_SQL})
"""

BUILD_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY click_time, ip NULLS FIRST, app NULLS FIRST, device NULLS FIRST,
                          os NULLS FIRST, channel NULLS FIRST, click_id NULLS FIRST,
                          is_attributed NULLS FIRST) - 1 AS row_id,
       ip, app, device, os, channel, click_time, CAST(day({_LOCAL}) AS INTEGER) AS day,
       CAST(hour({_LOCAL}) AS INTEGER) AS hour, is_attributed, click_id
FROM ({_TIMELINE_ROWS})
"""

FEATURE_READ_SQL = f"""
SELECT row_id, is_attributed AS target FROM ({BUILD_TIMELINE_SQL}) WHERE is_attributed IS NOT NULL
"""

FEATURE_WRITE_SQL = f"""
SELECT row_id, CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS ip_count
FROM ({BUILD_TIMELINE_SQL})
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH t AS (SELECT *, epoch_us(click_time) // 1000000 AS s FROM ({BUILD_TIMELINE_SQL}))
SELECT row_id, app, channel,
       CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS ip_count,
       CASE WHEN ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL THEN
         coalesce(lead(s) OVER (PARTITION BY ip, app, device, os ORDER BY s, row_id) - s, -10) + 10
       END AS ip_app_device_os_next
FROM t
"""

_FRAME = f"""
WITH t AS ({BUILD_TIMELINE_SQL}),
c AS (SELECT *, CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS ip_count FROM t)
"""

TRAINING_FRAME_SQL = _FRAME + """
SELECT row_id, is_attributed AS target, app, device, os, channel, hour, ip_count
FROM c WHERE is_attributed IS NOT NULL
"""

SCORING_FRAME_SQL = _FRAME + """
SELECT row_id, click_id AS sub, app, device, os, channel, hour, ip_count
FROM c WHERE click_id IS NOT NULL
"""

INGEST_CLICK_LOGS_SQL = """
SELECT 'train' AS source, CAST(NULL AS BIGINT) AS click_id, ip, app, device, os, channel, click_time,
       is_attributed = 1 AS is_attributed FROM train_clicks
UNION ALL
SELECT 'test', click_id, ip, app, device, os, channel, click_time, CAST(NULL AS BOOLEAN) FROM test_clicks
UNION ALL
SELECT 'supplement', click_id, ip, app, device, os, channel, click_time, CAST(NULL AS BOOLEAN)
FROM supplement_clicks
"""

TABLE_INGEST_SQL = """
SELECT is_attributed = 1 AS target, CAST(NULL AS BIGINT) AS sub, coalesce(ip, 0) AS ip, app,
       coalesce(device, 0) AS device, coalesce(os, 0) AS os, coalesce(channel, 0) AS channel, click_time
FROM train_clicks
UNION ALL
SELECT CAST(NULL AS BOOLEAN), click_id, coalesce(ip, 0), app, coalesce(device, 0), coalesce(os, 0),
       coalesce(channel, 0), click_time
FROM test_clicks
"""

NARROW_TYPES_SQL = """
WITH r AS (
  SELECT 'ip' AS "column", min(ip) AS min_value, max(ip) AS max_value FROM train_clicks
  UNION ALL SELECT 'app', min(app), max(app) FROM train_clicks
  UNION ALL SELECT 'device', min(device), max(device) FROM train_clicks
  UNION ALL SELECT 'os', min(os), max(os) FROM train_clicks
  UNION ALL SELECT 'channel', min(channel), max(channel) FROM train_clicks
  UNION ALL SELECT 'is_attributed', min(is_attributed), max(is_attributed) FROM train_clicks)
SELECT "column", CAST(min_value AS BIGINT) AS min_value, CAST(max_value AS BIGINT) AS max_value,
       CASE WHEN min_value IS NULL OR (min_value >= -128 AND max_value <= 127) THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM r
"""

VALIDATE_CLICK_LOGS_SQL = f"""
WITH rows AS (
  SELECT 'train' AS source, CAST(NULL AS BIGINT) AS click_id, ip, app, device, os, channel, click_time,
         attributed_time, is_attributed,
         click_time < TIMESTAMPTZ '2026-04-12 16:00:00+00' OR click_time >= TIMESTAMPTZ '2026-04-15 16:00:00+00'
           AS oos, FALSE AS off
  FROM train_clicks
  UNION ALL
  SELECT 'test', click_id, ip, app, device, os, channel, click_time, NULL, NULL,
         click_time < TIMESTAMPTZ '2026-04-16 16:00:00+00' OR click_time >= TIMESTAMPTZ '2026-04-17 16:00:00+00',
         {_BLOCK} IS NULL
  FROM test_clicks
  UNION ALL
  SELECT 'supplement', click_id, ip, app, device, os, channel, click_time, NULL, NULL,
         click_time < TIMESTAMPTZ '2026-04-16 16:00:00+00' OR click_time >= TIMESTAMPTZ '2026-04-17 16:00:00+00',
         FALSE
  FROM supplement_clicks),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source, ip, app, device, os, channel, click_time, attributed_time,
                               is_attributed ORDER BY click_id) AS copy
  FROM rows)
SELECT source, click_id, ip, app, click_time, 'null_code' AS rule FROM numbered
WHERE ip IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL
UNION ALL SELECT source, click_id, ip, app, click_time, 'out_of_span' FROM numbered WHERE oos
UNION ALL SELECT source, click_id, ip, app, click_time, 'off_hours' FROM numbered WHERE off
UNION ALL SELECT source, click_id, ip, app, click_time, 'repeat' FROM numbered WHERE copy > 1
"""
