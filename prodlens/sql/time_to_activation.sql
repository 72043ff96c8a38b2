-- Mean hours from signup to every onboarding completion, and the value at position n div 2
-- (1-based, ascending). The order statistic is found by narrowing: hour buckets, then second
-- buckets inside the chosen hour, then exact values inside the chosen second, so no step sorts
-- more than one small histogram.
WITH v AS (
  SELECT timestampdiff(MICROSECOND, u.signup_date, e.timestamp) AS us
  FROM {events} e JOIN {users} u ON e.user_id = u.user_id
  WHERE e.event_name = 'onboarding_completed'
),
stats AS (
  SELECT COUNT(*) AS n, SUM(CAST(us AS DECIMAL(38, 0))) AS total_us FROM v
),
h1 AS (
  SELECT FLOOR(us / 3600000000) AS b, COUNT(*) AS c FROM v GROUP BY FLOOR(us / 3600000000)
),
c1 AS (
  SELECT b, c, SUM(c) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - c AS before FROM h1
),
t1 AS (
  SELECT b, (SELECT n FROM stats) DIV 2 - before AS k
  FROM c1
  WHERE (SELECT n FROM stats) >= 2 AND before < (SELECT n FROM stats) DIV 2
    AND (SELECT n FROM stats) DIV 2 <= before + c
),
h2 AS (
  SELECT FLOOR(v.us / 1000000) AS b, COUNT(*) AS c
  FROM v JOIN t1 ON FLOOR(v.us / 3600000000) = t1.b
  GROUP BY FLOOR(v.us / 1000000)
),
c2 AS (
  SELECT b, c, SUM(c) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - c AS before FROM h2
),
t2 AS (
  SELECT b, (SELECT k FROM t1) - before AS k
  FROM c2
  WHERE before < (SELECT k FROM t1) AND (SELECT k FROM t1) <= before + c
),
h3 AS (
  SELECT v.us, COUNT(*) AS c
  FROM v JOIN t2 ON FLOOR(v.us / 1000000) = t2.b
  GROUP BY v.us
),
c3 AS (
  SELECT us, c, SUM(c) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - c AS before FROM h3
),
picked AS (
  SELECT us FROM c3 WHERE before < (SELECT k FROM t2) AND (SELECT k FROM t2) <= before + c
)
SELECT
  FLOOR(try_divide(CAST(total_us AS DOUBLE), n) / 3600000000 * 100 + 0.5) / 100 AS avg_hours_to_activate,
  FLOOR((SELECT us FROM picked) / 3600000000 * 100 + 0.5) / 100 AS median_hours_to_activate
FROM stats
