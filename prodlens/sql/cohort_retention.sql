-- Signup-month cohorts by whole weeks since signup, weeks 0 to 8. Events are first reduced to
-- one row per user and day with the day's first and last time: within a day the elapsed whole
-- days take at most two neighbouring values, reached by those two times.
WITH spans AS (
  SELECT user_id, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
  FROM {events}
  GROUP BY user_id, to_date(timestamp)
),
cells AS (
  SELECT DISTINCT u.user_id, date_format(u.signup_date, 'yyyy-MM') AS cohort_month, w.week_number
  FROM spans s
  JOIN {users} u ON s.user_id = u.user_id
  LATERAL VIEW explode(array(
    CAST(FLOOR(timestampdiff(DAY, u.signup_date, greatest(s.first_ts, u.signup_date)) / 7) AS BIGINT),
    CAST(FLOOR(timestampdiff(DAY, u.signup_date, s.last_ts) / 7) AS BIGINT))) w AS week_number
  WHERE s.last_ts >= u.signup_date
),
sizes AS (
  SELECT date_format(signup_date, 'yyyy-MM') AS cohort_month, COUNT(*) AS cohort_size
  FROM {users} GROUP BY date_format(signup_date, 'yyyy-MM')
)
SELECT c.cohort_month, c.week_number, COUNT(*) AS active_users, z.cohort_size,
       FLOOR(100D * COUNT(*) / z.cohort_size * 100 + 0.5) / 100 AS retention_pct
FROM cells c JOIN sizes z ON c.cohort_month = z.cohort_month
WHERE c.week_number BETWEEN 0 AND 8
GROUP BY c.cohort_month, c.week_number, z.cohort_size
ORDER BY c.cohort_month, c.week_number
