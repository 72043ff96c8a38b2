WITH r AS (
  SELECT (SELECT count(DISTINCT c.user_id) FROM clean_events c JOIN app_users u ON c.user_id = u.user_id
          WHERE CAST(c.ts AS DATE) - CAST(u.signup_date AS DATE) = 30) AS retained_users,
         (SELECT count(*) FROM app_users) AS total_users
)
SELECT 30 AS day, retained_users, total_users,
       floor(100.0::DOUBLE * retained_users / nullif(total_users, 0) * 100 + 0.5) / 100 AS retention_pct
FROM r
