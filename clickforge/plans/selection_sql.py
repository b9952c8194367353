"""Reference SQL (DuckDB dialect) for the search-ledger queries, written by
brute force: pairs of records for subset tests and every mask of a search's
universe for survival, independent of the enumeration joins used in Spark."""

LEDGER_MASKS_SQL = """
WITH f AS (SELECT DISTINCT search_id, feature, bit FROM search_features),
r AS (SELECT row_number() OVER () AS rec, * FROM search_scores),
e AS (SELECT r.rec, unnest(list_distinct(r.features)) AS feature, r.search_id FROM r),
m AS (SELECT e.rec, sum(CAST(1 AS BIGINT) << f.bit) AS mask, count(f.bit) AS known, count(*) AS n
      FROM e LEFT JOIN f ON f.search_id = e.search_id AND f.feature = e.feature GROUP BY e.rec),
j AS (SELECT r.*, m.mask, CAST(m.n AS INTEGER) AS size,
             row_number() OVER (PARTITION BY r.search_id, m.mask
                                ORDER BY r.recorded_at DESC, r.step DESC, r.score DESC NULLS LAST) AS pick
      FROM r JOIN m ON m.rec = r.rec WHERE m.known = m.n)
SELECT search_id, mask, model, size, list_sort(list_distinct(features)) AS features, score, step, recorded_at
FROM j WHERE pick = 1
"""

_RECORDS = f"""
recs AS ({LEDGER_MASKS_SQL}),
lose AS (SELECT s.*, EXISTS (SELECT 1 FROM recs t WHERE t.search_id = s.search_id AND t.mask <> s.mask
                             AND (t.mask & s.mask) = t.mask AND t.score > s.score) AS loses
         FROM recs s),
stat AS (SELECT s.*, CASE WHEN s.loses OR EXISTS (SELECT 1 FROM lose t WHERE t.search_id = s.search_id
                                                  AND t.loses AND (t.mask & s.mask) = t.mask)
                          THEN 'dominated' ELSE 'kept' END AS status
         FROM lose s),
uni AS (SELECT search_id, first(model) AS model, CAST(count(*) AS INTEGER) AS n,
               sum(CAST(1 AS BIGINT) << bit) AS universe
        FROM (SELECT DISTINCT search_id, model, bit FROM search_features) GROUP BY search_id),
masks AS (SELECT u.search_id, g.m AS mask
          FROM uni u, LATERAL (SELECT unnest(generate_series(1, (CAST(1 AS BIGINT) << u.n) - 1)) AS m) g),
alive AS (SELECT m.* FROM masks m WHERE NOT EXISTS (SELECT 1 FROM lose l WHERE l.search_id = m.search_id
                                                    AND l.loses AND (l.mask & m.mask) = l.mask)),
leaf AS (SELECT s.* FROM stat s WHERE s.status = 'kept' AND NOT EXISTS (
           SELECT 1 FROM alive a WHERE a.search_id = s.search_id AND (a.mask & s.mask) = s.mask
           AND bit_count(a.mask) = bit_count(s.mask) + 1))
"""

SUBSET_DOMINANCE_SQL = f"""
WITH {_RECORDS}
SELECT search_id, mask, features, size, score, step, status FROM stat
"""

BEST_SUBSETS_SQL = f"""
WITH {_RECORDS}
SELECT search_id, mask, features, size, score FROM leaf
"""

SEARCH_PROGRESS_SQL = f"""
WITH {_RECORDS},
counts AS (SELECT u.search_id, u.model, u.n,
                  (SELECT count(*) FROM alive a WHERE a.search_id = u.search_id) AS surviving,
                  (SELECT count(*) FROM alive a JOIN recs r ON r.search_id = a.search_id AND r.mask = a.mask
                   WHERE a.search_id = u.search_id) AS scored,
                  (SELECT count(*) FROM leaf l WHERE l.search_id = u.search_id) AS leaves,
                  (SELECT count(*) FROM leaf l WHERE l.search_id = u.search_id AND l.score > 0.85) AS leaves_above
           FROM uni u)
SELECT search_id, model, n, surviving, scored, scored / surviving AS progress, leaves, leaves_above,
       scored = surviving OR leaves_above >= 1 AS stop
FROM counts
"""

PRUNE_SUBSETS_SQL = f"""
WITH {_RECORDS}
SELECT s.search_id, s.mask, s.features, s.size, s.score FROM stat s
WHERE s.status = 'kept' AND EXISTS (
  SELECT 1 FROM alive a LEFT JOIN recs r ON r.search_id = a.search_id AND r.mask = a.mask
  WHERE a.search_id = s.search_id AND (a.mask & s.mask) = s.mask
    AND (r.mask IS NULL OR (r.score IS NOT NULL AND r.score >= 0.75)))
"""

BEST_FEATURE_SET_SQL = f"""
WITH {_RECORDS},
ranked AS (SELECT l.*, row_number() OVER (PARTITION BY search_id ORDER BY score DESC, size, mask) AS r
           FROM leaf l WHERE score IS NOT NULL)
SELECT search_id, model, mask, features, score FROM ranked WHERE r = 1
"""

SUBSET_CANDIDATES_SQL = f"""
WITH {_RECORDS},
names AS (SELECT DISTINCT search_id, bit, feature FROM search_features),
cand AS (SELECT m.* FROM masks m
         WHERE NOT EXISTS (SELECT 1 FROM recs r WHERE r.search_id = m.search_id AND r.mask = m.mask)
           AND m.mask IN (SELECT a.mask FROM alive a WHERE a.search_id = m.search_id)
           AND NOT EXISTS (SELECT 1 FROM names b WHERE b.search_id = m.search_id
                           AND (m.mask >> b.bit) & 1 = 1 AND (m.mask & ~(CAST(1 AS BIGINT) << b.bit)) <> 0
                           AND NOT EXISTS (SELECT 1 FROM recs r WHERE r.search_id = m.search_id
                                           AND r.mask = (m.mask & ~(CAST(1 AS BIGINT) << b.bit)))))
SELECT c.search_id, c.mask, CAST(bit_count(c.mask) AS INTEGER) AS size,
       list_sort(list(b.feature)) AS features
FROM cand c JOIN names b ON b.search_id = c.search_id AND (c.mask >> b.bit) & 1 = 1
GROUP BY c.search_id, c.mask
"""

SEARCH_LEARNING_CURVE_SQL = """
WITH one AS (SELECT *, row_number() OVER (PARTITION BY search_id, step
                                          ORDER BY recorded_at DESC, score DESC NULLS LAST) AS r
             FROM search_scores)
SELECT search_id, step, score,
       max(score) OVER (PARTITION BY search_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS best_so_far
FROM one WHERE r = 1
"""

FEATURE_CONTRIBUTIONS_SQL = f"""
WITH {_RECORDS},
names AS (SELECT DISTINCT search_id, model, bit, feature FROM search_features),
pairs AS (SELECT n.model, n.feature, small.score AS without_it, big.score AS with_it
          FROM names n JOIN recs big ON big.search_id = n.search_id AND (big.mask >> n.bit) & 1 = 1
          JOIN recs small ON small.search_id = n.search_id AND small.mask = big.mask - (CAST(1 AS BIGINT) << n.bit)
          WHERE big.score IS NOT NULL AND small.score IS NOT NULL),
gain AS (SELECT model, feature, count(*) AS pairs, count(*) FILTER (with_it > without_it) AS improved,
                avg(without_it) AS mean_without, avg(with_it) AS mean_with FROM pairs GROUP BY ALL),
held AS (SELECT n.model, n.feature, count(l.mask) AS leaves, count(DISTINCT n.search_id) AS searches
         FROM names n LEFT JOIN leaf l ON l.search_id = n.search_id AND (l.mask >> n.bit) & 1 = 1 GROUP BY ALL)
SELECT h.model, h.feature, h.searches, coalesce(g.pairs, 0) AS pairs, coalesce(g.improved, 0) AS improved,
       g.mean_without, g.mean_with, h.leaves
FROM held h LEFT JOIN gain g ON g.model = h.model AND g.feature = h.feature
"""
