"""Reference SQL (DuckDB dialect) for the blending jobs over the
``stack_scores`` and ``test_clicks`` views."""

WEIGHTED_BLEND_SQL = """
WITH latest AS (
  SELECT click_id, model, score,
         row_number() OVER (PARTITION BY click_id, model ORDER BY scored_at DESC, score DESC) AS r
  FROM stack_scores WHERE score IS NOT NULL),
w AS (SELECT l.click_id, l.score,
             CASE l.model WHEN 'lgbm' THEN 1.0 WHEN 'xgb' THEN 1.0 WHEN 'catboost' THEN 2.0 END AS weight
      FROM latest l WHERE r = 1),
ids AS (SELECT DISTINCT click_id FROM stack_scores)
SELECT ids.click_id, sum(w.weight * w.score) / sum(w.weight) AS is_attributed,
       CAST(count(w.weight) AS INTEGER) AS models
FROM ids LEFT JOIN w ON w.click_id = ids.click_id GROUP BY ids.click_id
"""

WRITE_SUBMISSION_SQL = f"""
WITH b AS ({WEIGHTED_BLEND_SQL})
SELECT t.click_id, b.is_attributed FROM test_clicks t LEFT JOIN b ON b.click_id = t.click_id
"""
