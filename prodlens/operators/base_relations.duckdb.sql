-- Shared relations of the DuckDB reference queries, over views app_users, app_events and
-- initiatives: the clean events (first copy per event_id by load order, then the filters) and
-- the per-user feature table.
WITH clean_events AS (
  SELECT event_id, user_id, ts, event_name, session_id, platform, feature, experiment_group, loaded_at
  FROM (
    SELECT event_id, user_id, "timestamp" AS ts, event_name, session_id, platform, feature, experiment_group, loaded_at,
           row_number() OVER (PARTITION BY event_id ORDER BY loaded_at ASC NULLS LAST, "timestamp" ASC NULLS LAST,
             event_name ASC NULLS LAST, user_id ASC NULLS LAST, session_id ASC NULLS LAST, platform ASC NULLS LAST,
             feature ASC NULLS LAST, experiment_group ASC NULLS LAST) AS rn
    FROM app_events
  ) ranked
  WHERE rn = 1 AND user_id IS NOT NULL
    AND ts >= TIMESTAMP '2020-01-01 00:00:00' AND ts < TIMESTAMP '2030-01-01 00:00:00'
),
user_flags AS (
  SELECT user_id,
         bool_or(event_name = 'onboarding_completed') AS activated,
         bool_or(event_name = 'ai_assistant_opened') AS ai_adopter,
         bool_or(event_name = 'subscription_started') AS subscribed,
         count_if(event_name = 'ai_query_submitted') AS ai_query_count,
         count_if(event_name = 'ai_response_rated') AS ai_rating_count
  FROM clean_events GROUP BY user_id
),
user_features AS (
  SELECT u.*,
         coalesce(f.activated, false) AS activated, coalesce(f.ai_adopter, false) AS ai_adopter,
         coalesce(f.subscribed, false) AS subscribed,
         CAST(coalesce(f.ai_query_count, 0) AS BIGINT) AS ai_query_count,
         CAST(coalesce(f.ai_rating_count, 0) AS BIGINT) AS ai_rating_count
  FROM app_users u LEFT JOIN user_flags f ON u.user_id = f.user_id
),
stages AS (
  SELECT * FROM (VALUES (1, 'signup'), (2, 'onboarding_started'), (3, 'onboarding_completed'),
    (4, 'project_created'), (5, 'ai_assistant_opened'), (6, 'output_saved')) AS s(stage_order, stage)
),
funnel_counts AS (
  SELECT s.stage_order, s.stage,
         CAST(CASE WHEN s.stage = 'signup' THEN (SELECT count(*) FROM app_users)
              ELSE (SELECT count(DISTINCT c.user_id) FROM clean_events c WHERE c.event_name = s.stage) END AS BIGINT)
           AS users_reached
  FROM stages s
),
funnel_rows AS (
  SELECT stage_order, stage, users_reached,
         CASE WHEN lag(users_reached) OVER w IS NULL OR lag(users_reached) OVER w = 0 THEN 100.0::DOUBLE
              ELSE floor(100.0::DOUBLE * users_reached / lag(users_reached) OVER w * 100 + 0.5) / 100 END
           AS conversion_from_previous_pct,
         CASE WHEN first_value(users_reached) OVER w = 0 THEN 0.0::DOUBLE
              ELSE floor(100.0::DOUBLE * users_reached / first_value(users_reached) OVER w * 100 + 0.5) / 100 END
           AS conversion_from_start_pct
  FROM funnel_counts
  WINDOW w AS (ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
arm_rows AS (
  SELECT a.experiment_group,
         CAST(count(u.user_id) AS BIGINT) AS n_users,
         CAST(count_if(coalesce(f.activated, false)) AS BIGINT) AS n_activated
  FROM (VALUES ('control'), ('treatment')) AS a(experiment_group)
  LEFT JOIN app_users u ON u.experiment_group = a.experiment_group
  LEFT JOIN user_flags f ON f.user_id = u.user_id
  GROUP BY a.experiment_group
),
ab_z AS (
  SELECT c.n_users AS n_control, t.n_users AS n_treatment,
         c.n_activated::DOUBLE / nullif(c.n_users, 0) AS p1, t.n_activated::DOUBLE / nullif(t.n_users, 0) AS p2,
         (c.n_activated + t.n_activated)::DOUBLE / nullif(c.n_users + t.n_users, 0) AS pooled
  FROM arm_rows c, arm_rows t WHERE c.experiment_group = 'control' AND t.experiment_group = 'treatment'
),
ab_significance AS (
  SELECT (p2 - p1) / nullif(sqrt(pooled * (1 - pooled) * (1.0 / n_control + 1.0 / n_treatment)), 0) AS z
  FROM ab_z
)
