WITH days AS (SELECT * FROM (VALUES (1), (7), (14), (30)) AS d(day)),
active AS (
  SELECT CAST(c.ts AS DATE) - CAST(u.signup_date AS DATE) AS day, count(DISTINCT c.user_id) AS retained
  FROM clean_events c JOIN app_users u ON c.user_id = u.user_id GROUP BY 1
)
SELECT d.day, floor(100.0::DOUBLE * coalesce(a.retained, 0) / nullif((SELECT count(*) FROM app_users), 0) * 100 + 0.5) / 100
         AS retention_pct
FROM days d LEFT JOIN active a ON a.day = d.day
