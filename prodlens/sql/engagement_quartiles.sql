-- Assistant users cut into four equal-count tiles by query count (NTILE sizes: the first
-- n mod 4 tiles hold one more user). Computed from the histogram of query counts, so no global
-- sort of users is needed: each tile takes the overlap of its rank range with every bucket.
WITH per_user AS (
  SELECT user_id, COUNT(*) AS queries
  FROM {events} WHERE event_name = 'ai_query_submitted'
  GROUP BY user_id
),
hist AS (
  SELECT queries, COUNT(*) AS n FROM per_user GROUP BY queries
),
ranked AS (
  SELECT queries, n, SUM(n) OVER (ORDER BY queries ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS before
  FROM hist
),
total AS (
  SELECT SUM(n) AS n_all FROM hist
),
-- Each histogram bucket, once per tile (a fixed four), with the tile's rank range [lo, hi).
bucket_tiles AS (
  SELECT r.queries, r.n, r.before, t.tile, t.label,
         (t.tile - 1) * ((SELECT n_all FROM total) DIV 4) + LEAST(t.tile - 1, (SELECT n_all FROM total) % 4) AS lo,
         t.tile * ((SELECT n_all FROM total) DIV 4) + LEAST(t.tile, (SELECT n_all FROM total) % 4) AS hi
  FROM ranked r
  LATERAL VIEW INLINE(ARRAY(
    NAMED_STRUCT('tile', 1, 'label', 'Low engagement'), NAMED_STRUCT('tile', 2, 'label', 'Medium engagement'),
    NAMED_STRUCT('tile', 3, 'label', 'High engagement'), NAMED_STRUCT('tile', 4, 'label', 'Power users'))) t
),
overlap AS (
  SELECT tile, label, queries, GREATEST(0, LEAST(before + n, hi) - GREATEST(before, lo)) AS k
  FROM bucket_tiles
)
SELECT label AS segment, SUM(k) AS n_users,
       FLOOR(SUM(k * queries) / SUM(k) * 100 + 0.5) / 100 AS avg_ai_queries,
       MIN(queries) AS min_queries, MAX(queries) AS max_queries
FROM overlap
WHERE k > 0
GROUP BY tile, label
ORDER BY tile
