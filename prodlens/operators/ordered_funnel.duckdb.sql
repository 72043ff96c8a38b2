-- One step for each stage: the first event at or after the time the stage before was reached.
WITH e AS (SELECT c.user_id, c.ts, c.event_name FROM clean_events c),
s1 AS (SELECT user_id, signup_date AS t FROM app_users),
s2 AS (SELECT user_id, min(ts) AS t FROM s1 JOIN e USING (user_id) WHERE event_name = 'onboarding_started' AND ts >= t GROUP BY user_id),
s3 AS (SELECT user_id, min(ts) AS t FROM s2 JOIN e USING (user_id) WHERE event_name = 'onboarding_completed' AND ts >= t GROUP BY user_id),
s4 AS (SELECT user_id, min(ts) AS t FROM s3 JOIN e USING (user_id) WHERE event_name = 'project_created' AND ts >= t GROUP BY user_id),
s5 AS (SELECT user_id, min(ts) AS t FROM s4 JOIN e USING (user_id) WHERE event_name = 'ai_assistant_opened' AND ts >= t GROUP BY user_id),
s6 AS (SELECT user_id, min(ts) AS t FROM s5 JOIN e USING (user_id) WHERE event_name = 'output_saved' AND ts >= t GROUP BY user_id),
reached AS (
  SELECT 1 AS stage_order, user_id FROM s1 UNION ALL SELECT 2, user_id FROM s2 UNION ALL SELECT 3, user_id FROM s3
  UNION ALL SELECT 4, user_id FROM s4 UNION ALL SELECT 5, user_id FROM s5 UNION ALL SELECT 6, user_id FROM s6
),
counted AS (
  SELECT s.stage_order, s.stage, (SELECT count(*) FROM reached r WHERE r.stage_order = s.stage_order) AS users_reached,
         (SELECT count(DISTINCT e.user_id) FROM e SEMI JOIN app_users u ON e.user_id = u.user_id
          WHERE e.event_name = s.stage AND s.stage_order > 1
            AND e.user_id NOT IN (SELECT r.user_id FROM reached r WHERE r.stage_order = s.stage_order)) AS out_of_order_users
  FROM stages s
)
SELECT stage_order, stage, users_reached,
       CASE WHEN coalesce(lag(users_reached) OVER w, 0) = 0 THEN 100.0::DOUBLE
            ELSE floor(100.0::DOUBLE * users_reached / lag(users_reached) OVER w * 100 + 0.5) / 100 END AS conversion_from_previous_pct,
       CASE WHEN first(users_reached) OVER w = 0 THEN 0.0::DOUBLE
            ELSE floor(100.0::DOUBLE * users_reached / first(users_reached) OVER w * 100 + 0.5) / 100 END AS conversion_from_start_pct,
       out_of_order_users
FROM counted WINDOW w AS (ORDER BY stage_order)
