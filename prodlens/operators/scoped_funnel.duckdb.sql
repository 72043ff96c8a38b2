WITH counts AS (
  SELECT s.stage_order, s.stage,
         CAST(CASE WHEN s.stage = 'signup' THEN (SELECT count(*) FROM app_users WHERE device IS NOT NULL)
              ELSE (SELECT count(DISTINCT c.user_id) FROM clean_events c JOIN app_users u ON c.user_id = u.user_id
                    WHERE u.device IS NOT NULL AND c.event_name = s.stage) END AS BIGINT) AS users_reached
  FROM stages s
)
SELECT stage_order, stage, users_reached,
       CASE WHEN lag(users_reached) OVER w IS NULL OR lag(users_reached) OVER w = 0 THEN 100.0::DOUBLE
            ELSE floor(100.0::DOUBLE * users_reached / lag(users_reached) OVER w * 100 + 0.5) / 100 END
         AS conversion_from_previous_pct,
       CASE WHEN first_value(users_reached) OVER w = 0 THEN 0.0::DOUBLE
            ELSE floor(100.0::DOUBLE * users_reached / first_value(users_reached) OVER w * 100 + 0.5) / 100 END
         AS conversion_from_start_pct
FROM counts
WINDOW w AS (ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
