WITH cells AS (
  SELECT strftime(u.signup_date, '%Y-%m') AS cohort_month,
         CAST(floor(floor((epoch_us(c.ts) - epoch_us(u.signup_date)) / 86400000000.0) / 7) AS BIGINT) AS weeks_since_signup,
         c.user_id
  FROM clean_events c JOIN app_users u ON c.user_id = u.user_id
  WHERE c.ts >= u.signup_date
),
sizes AS (SELECT strftime(signup_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM app_users GROUP BY 1)
SELECT c.cohort_month, c.weeks_since_signup, count(DISTINCT c.user_id) AS active_users, s.cohort_size,
       floor(100.0::DOUBLE * count(DISTINCT c.user_id) / s.cohort_size * 100 + 0.5) / 100 AS retention_pct
FROM cells c JOIN sizes s ON c.cohort_month = s.cohort_month
GROUP BY c.cohort_month, c.weeks_since_signup, s.cohort_size
