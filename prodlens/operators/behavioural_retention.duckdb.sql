WITH retained AS (
  SELECT DISTINCT c.user_id FROM clean_events c JOIN app_users u ON c.user_id = u.user_id
  WHERE CAST(c.ts AS DATE) - CAST(u.signup_date AS DATE) = 30
),
f AS (
  SELECT uf.ai_adopter, uf.activated, r.user_id IS NOT NULL AS ret
  FROM user_features uf LEFT JOIN retained r ON uf.user_id = r.user_id
),
cohorts AS (
  SELECT 'ai_adopter=True' AS cohort, count_if(ai_adopter) AS n, count_if(ai_adopter AND ret) AS r FROM f
  UNION ALL SELECT 'ai_adopter=False', count_if(NOT ai_adopter), count_if(NOT ai_adopter AND ret) FROM f
  UNION ALL SELECT 'activated=True', count_if(activated), count_if(activated AND ret) FROM f
  UNION ALL SELECT 'activated=False', count_if(NOT activated), count_if(NOT activated AND ret) FROM f
)
SELECT cohort, n AS n_users, floor(100.0::DOUBLE * r / n * 100 + 0.5) / 100 AS retention_day_30_pct,
       'Association only: users who adopt or activate differ in many ways, so the gap is not a causal effect.' AS note
FROM cohorts WHERE n > 0
