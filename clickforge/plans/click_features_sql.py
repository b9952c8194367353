"""Reference SQL (DuckDB dialect) for the per-click feature jobs.

Each statement states the job's result directly over the ``train_clicks``
view, with brute-force formulations where possible (correlated frames
instead of slicing, window functions instead of joins), so that the tests
compare two independent derivations.
"""

# Epoch seconds, local hour and local day of month of click_time (UTC+8).
_T = "(epoch_us(click_time) // 1000000)"
_LOCAL = "make_timestamp(epoch_us(click_time) + 28800000000)"

GROUP_COUNT_SQL = """
SELECT ip, app, device, os, channel, click_time,
       CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS count_by_ip
FROM train_clicks
"""

GROUP_AGGREGATE_SQL = f"""
WITH b AS (SELECT *, hour({_LOCAL}) AS h FROM train_clicks)
SELECT ip, app, device, os, channel, click_time,
       CASE WHEN ip IS NOT NULL AND app IS NOT NULL THEN avg(h) OVER (PARTITION BY ip, app) END
         AS mean_hour_by_ip_app,
       CASE WHEN ip IS NOT NULL AND app IS NOT NULL THEN var_samp(h) OVER (PARTITION BY ip, app) END
         AS var_hour_by_ip_app
FROM b
"""

GROUP_DISTINCT_COUNT_SQL = """
WITH g AS (SELECT ip, count(DISTINCT app) AS a, count(DISTINCT channel) AS c
           FROM train_clicks WHERE ip IS NOT NULL GROUP BY ip)
SELECT t.ip, t.app, t.device, t.os, t.channel, t.click_time,
       g.a AS nunique_app_by_ip, g.c AS nunique_channel_by_ip
FROM train_clicks t LEFT JOIN g ON t.ip = g.ip
"""

TRAILING_COUNT_SQL = f"""
WITH b AS (
  SELECT *, {_T} AS t,
         row_number() OVER (PARTITION BY ip ORDER BY {_T}, app NULLS FIRST, device NULLS FIRST,
                            os NULLS FIRST, channel NULLS FIRST) AS pos
  FROM train_clicks)
SELECT r.ip, r.app, r.device, r.os, r.channel, r.click_time,
       CASE WHEN r.ip IS NOT NULL THEN
         (SELECT count(*) FROM b s WHERE s.ip = r.ip AND s.pos <= r.pos AND s.t > r.t - 300)
       END AS trailing_5min_count_by_ip
FROM b r
"""

TRAILING_AGGREGATE_SQL = f"""
WITH b AS (
  SELECT *, {_T} AS t,
         row_number() OVER (PARTITION BY ip, os ORDER BY {_T}, app NULLS FIRST, device NULLS FIRST,
                            channel NULLS FIRST) AS pos
  FROM train_clicks)
SELECT r.ip, r.os, r.app, r.device, r.channel, r.click_time,
       CASE WHEN r.ip IS NOT NULL AND r.os IS NOT NULL THEN
         (SELECT max(s.channel) FROM b s
          WHERE s.ip = r.ip AND s.os = r.os AND s.pos <= r.pos AND s.t > r.t - 900) END AS max_channel,
       CASE WHEN r.ip IS NOT NULL AND r.os IS NOT NULL THEN
         (SELECT avg(s.channel) FROM b s
          WHERE s.ip = r.ip AND s.os = r.os AND s.pos <= r.pos AND s.t > r.t - 900) END AS mean_channel
FROM b r
"""

TRAILING_MEDIAN_SQL = f"""
WITH b AS (
  SELECT *, {_T} AS t,
         row_number() OVER (PARTITION BY ip ORDER BY {_T}, app NULLS FIRST, device NULLS FIRST,
                            os NULLS FIRST, channel NULLS FIRST) AS pos
  FROM train_clicks)
SELECT r.ip, r.app, r.device, r.os, r.channel, r.click_time,
       CASE WHEN r.ip IS NOT NULL THEN
         (SELECT CAST(median(s.channel) AS DOUBLE) FROM b s
          WHERE s.ip = r.ip AND s.pos <= r.pos AND s.t > r.t - 600) END AS median_channel
FROM b r
"""

NEXT_EVENT_DELTA_SQL = f"""
SELECT ip, app, device, os, channel, click_time,
       CASE WHEN ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL THEN
         coalesce(lead({_T}) OVER (PARTITION BY ip, app, device, os
                                   ORDER BY {_T}, channel NULLS FIRST) - {_T}, -10) + 10
       END AS next_click_by_ip_app_device_os
FROM train_clicks
"""

PREVIOUS_EVENT_DELTA_SQL = f"""
SELECT ip, app, device, os, channel, click_time,
       CASE WHEN ip IS NOT NULL AND app IS NOT NULL THEN
         coalesce(lag({_T}) OVER (PARTITION BY ip, app
                                  ORDER BY {_T}, device NULLS FIRST, os NULLS FIRST,
                                           channel NULLS FIRST) - {_T}, -10) + 10
       END AS previous_click_by_ip_app
FROM train_clicks
"""

_BINS = f"""
c AS (SELECT ip, {_T} // 600 AS b, ({_T} % 600) // 20 AS bin, count(*) AS n
      FROM train_clicks WHERE ip IS NOT NULL GROUP BY ALL),
g AS (SELECT ip, b, min(bin) AS lo, max(bin) AS hi, sum(n) AS clicks FROM c GROUP BY ALL),
d AS (SELECT ip, b, lo, hi, clicks, unnest(generate_series(lo, hi)) AS bin FROM g),
dense AS (SELECT d.ip, d.b, d.lo, d.hi, d.clicks, d.bin - d.lo AS j, coalesce(c.n, 0) AS n
          FROM d LEFT JOIN c ON c.ip = d.ip AND c.b = d.b AND c.bin = d.bin)
"""

BINNED_COUNTS_SQL = f"""
WITH {_BINS}
SELECT ip, to_timestamp(b * 600) AS bucket_start, CAST(j AS INTEGER) AS bin, CAST(n AS BIGINT) AS clicks
FROM dense
"""

# Exact spread: with S = sum c, M = N max(c) - S and the circular
# autocorrelation C[l], spread = floor(10000 sqrt(T) / (N M^2)) where
# T = sum_{l>=1} (N C[l] - S^2)^2; the floor is settled in 128-bit integers.
_SPREAD = f"""
WITH {_BINS},
stats AS (SELECT ip, b, clicks, CAST(hi - lo + 1 AS HUGEINT) AS N, CAST(sum(n) AS HUGEINT) AS S,
                 CAST(max(n) AS HUGEINT) AS mx
          FROM dense GROUP BY ALL),
lags AS (SELECT x.ip, x.b, l.lag, sum(CAST(x.n AS HUGEINT) * y.n) AS C
         FROM dense x
         JOIN (SELECT DISTINCT ip, b, j AS lag FROM dense WHERE j > 0) l ON l.ip = x.ip AND l.b = x.b
         JOIN dense y ON y.ip = x.ip AND y.b = x.b AND y.j = (x.j + l.lag) % (x.hi - x.lo + 1)
         GROUP BY ALL),
tsum AS (SELECT s.ip, s.b, s.clicks, s.N, s.S, s.N * s.mx - s.S AS M,
                coalesce(sum((s.N * l.C - s.S * s.S) * (s.N * l.C - s.S * s.S)), 0) AS T
         FROM stats s LEFT JOIN lags l ON l.ip = s.ip AND l.b = s.b GROUP BY ALL),
approx AS (SELECT *, CASE WHEN M > 0 THEN CAST(floor(10000 * sqrt(CAST(T AS DOUBLE))
                                                      / CAST(N * M * M AS DOUBLE)) AS HUGEINT) END AS v
           FROM tsum),
spread AS (SELECT ip, b, clicks,
                  CASE WHEN M <= 0 THEN 0
                       WHEN (v + 1) * (v + 1) * N * N * M * M * M * M <= 100000000 * T THEN v + 1
                       WHEN v * v * N * N * M * M * M * M <= 100000000 * T THEN v
                       ELSE v - 1 END AS spread
           FROM approx)
"""

SPECTRAL_SPREAD_SQL = _SPREAD + """
SELECT ip, to_timestamp(b * 600) AS bucket_start, CAST(clicks AS BIGINT) AS clicks,
       CAST(spread AS INTEGER) AS spread
FROM spread
"""

SPECTRAL_SPREAD_LITERAL_SQL = f"""
WITH {_BINS},
stats AS (SELECT ip, b, clicks, CAST(hi - lo + 1 AS HUGEINT) AS N, CAST(sum(n) AS HUGEINT) AS S,
                 CAST(max(n) AS HUGEINT) AS mx
          FROM dense GROUP BY ALL),
ys AS (SELECT s.ip, s.b, s.clicks, s.N, s.N * s.mx - s.S AS M,
              sum((s.N * d.n - s.S) * (s.N * d.n - s.S)) AS sy,
              sum((s.N * d.n - s.S) * (s.N * d.n - s.S) * (s.N * d.n - s.S) * (s.N * d.n - s.S)) AS sy2
       FROM stats s JOIN dense d ON d.ip = s.ip AND d.b = s.b GROUP BY ALL),
r AS (SELECT *, N * sy2 - sy * sy AS R, N * N * N * M * M AS D FROM ys),
approx AS (SELECT *, CASE WHEN M > 0 THEN CAST(floor(10000 * sqrt(CAST(R AS DOUBLE)) / CAST(D AS DOUBLE))
                                                AS HUGEINT) END AS v FROM r)
SELECT ip, to_timestamp(b * 600) AS bucket_start, CAST(clicks AS BIGINT) AS clicks,
       CAST(CASE WHEN M <= 0 THEN 0
                 WHEN (v + 1) * (v + 1) * D * D <= 100000000 * R THEN v + 1
                 WHEN v * v * D * D <= 100000000 * R THEN v
                 ELSE v - 1 END AS INTEGER) AS spread
FROM approx
"""

PERIODIC_CLICKERS_SQL = _SPREAD + """
SELECT CAST(row_number() OVER (ORDER BY spread DESC, clicks DESC, ip, b) AS INTEGER) AS rank,
       ip, to_timestamp(b * 600) AS bucket_start, CAST(clicks AS BIGINT) AS clicks,
       CAST(spread AS INTEGER) AS spread
FROM spread
ORDER BY rank
LIMIT 100
"""

CALENDAR_PARTS_SQL = f"""
SELECT ip, app, device, os, channel, click_time, {_LOCAL} AS local_time,
       CAST(day({_LOCAL}) AS INTEGER) AS day, CAST(hour({_LOCAL}) AS INTEGER) AS hour
FROM train_clicks
"""

CLICK_COUNT_FEATURES_SQL = f"""
WITH b AS (SELECT *, day({_LOCAL}) AS d, hour({_LOCAL}) AS h FROM train_clicks)
SELECT ip, app, device, os, channel, click_time,
  CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS count_by_ip,
  CASE WHEN ip IS NOT NULL AND app IS NOT NULL THEN count(*) OVER (PARTITION BY ip, app) END
    AS count_by_ip_app,
  CASE WHEN ip IS NOT NULL AND app IS NOT NULL AND os IS NOT NULL
       THEN count(*) OVER (PARTITION BY ip, app, os) END AS count_by_ip_app_os,
  CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip, d, h) END AS count_by_ip_day_hour,
  CASE WHEN app IS NOT NULL AND channel IS NOT NULL THEN count(*) OVER (PARTITION BY app, channel) END
    AS count_by_app_channel
FROM b
"""

# One total order for all features of a row: exact repeats are told apart by
# a row identity so that every feature refers to the same position.
_ORDER_ALL = (f"{_T}, ip NULLS FIRST, app NULLS FIRST, device NULLS FIRST, os NULLS FIRST, "
              "channel NULLS FIRST, rid")
_WITH_RID = "(SELECT *, row_number() OVER () AS rid FROM train_clicks)"

NEXT_CLICK_FEATURES_SQL = f"""
SELECT ip, app, device, os, channel, click_time,
  CASE WHEN ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL THEN
    coalesce(lead({_T}) OVER (PARTITION BY ip, app, device, os ORDER BY {_ORDER_ALL}) - {_T}, -10) + 10
  END AS next_by_ip_app_device_os,
  CASE WHEN ip IS NOT NULL AND os IS NOT NULL AND device IS NOT NULL THEN
    coalesce(lead({_T}, 2) OVER (PARTITION BY ip, os, device ORDER BY {_ORDER_ALL}) - {_T}, -10) + 10
  END AS next2_by_ip_os_device,
  CASE WHEN ip IS NOT NULL AND app IS NOT NULL THEN
    coalesce(lag({_T}) OVER (PARTITION BY ip, app ORDER BY {_ORDER_ALL}) - {_T}, -10) + 10
  END AS previous_by_ip_app,
  CASE WHEN ip IS NOT NULL AND channel IS NOT NULL THEN
    coalesce(lag({_T}) OVER (PARTITION BY ip, channel ORDER BY {_ORDER_ALL}) - {_T}, -10) + 10
  END AS previous_by_ip_channel
FROM {_WITH_RID}
"""

TRAILING_WINDOW_FEATURES_SQL = f"""
WITH b AS (
  SELECT *, {_T} AS t,
    row_number() OVER (PARTITION BY ip ORDER BY {_ORDER_ALL}) AS p_ip,
    row_number() OVER (PARTITION BY ip, app ORDER BY {_ORDER_ALL}) AS p_ip_app,
    row_number() OVER (PARTITION BY ip, device ORDER BY {_ORDER_ALL}) AS p_ip_device,
    row_number() OVER (PARTITION BY ip, os ORDER BY {_ORDER_ALL}) AS p_ip_os
  FROM {_WITH_RID})
SELECT r.ip, r.app, r.device, r.os, r.channel, r.click_time,
  CASE WHEN r.ip IS NOT NULL THEN (SELECT count(s.os) FROM b s
    WHERE s.ip = r.ip AND s.p_ip <= r.p_ip AND s.t > r.t - 300) END AS ip_5min_os_count,
  CASE WHEN r.ip IS NOT NULL AND r.app IS NOT NULL THEN (SELECT count(*) FROM b s
    WHERE s.ip = r.ip AND s.app = r.app AND s.p_ip_app <= r.p_ip_app AND s.t > r.t - 3600) END
    AS ip_app_60min_count,
  CASE WHEN r.ip IS NOT NULL AND r.device IS NOT NULL THEN (SELECT count(*) FROM b s
    WHERE s.ip = r.ip AND s.device = r.device AND s.p_ip_device <= r.p_ip_device AND s.t > r.t - 60) END
    AS ip_device_1min_count,
  CASE WHEN r.ip IS NOT NULL AND r.os IS NOT NULL THEN (SELECT max(s.channel) FROM b s
    WHERE s.ip = r.ip AND s.os = r.os AND s.p_ip_os <= r.p_ip_os AND s.t > r.t - 900) END
    AS ip_os_15min_max_channel
FROM b r
"""

STREAM_GROUP_COUNTS_SQL = """
SELECT ip, count(*) AS clicks FROM train_clicks WHERE ip IS NOT NULL GROUP BY ip
"""

STREAM_CLICK_INGEST_SQL = """
SELECT ip, app, device, os, channel, click_time, is_attributed = 1 AS is_attributed FROM train_clicks
"""
