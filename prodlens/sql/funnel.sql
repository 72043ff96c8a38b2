-- Onboarding funnel in SQL: conversion from the previous stage is NULL for the first stage and
-- after a stage with no users; conversion from the start is NULL when signup has no users.
WITH stages AS (
  SELECT * FROM VALUES
    (1, 'signup'), (2, 'onboarding_started'), (3, 'onboarding_completed'),
    (4, 'project_created'), (5, 'ai_assistant_opened'), (6, 'output_saved')
  AS s(stage_order, stage)
),
stage_users AS (
  SELECT DISTINCT user_id, event_name AS stage
  FROM {events}
  WHERE event_name IN ('onboarding_started', 'onboarding_completed', 'project_created',
                       'ai_assistant_opened', 'output_saved')
),
reached AS (
  SELECT stage, COUNT(*) AS users_reached FROM stage_users GROUP BY stage
  UNION ALL
  SELECT 'signup' AS stage, COUNT(DISTINCT user_id) AS users_reached FROM {users}
),
counted AS (
  SELECT s.stage_order, s.stage, COALESCE(r.users_reached, 0) AS users_reached
  FROM stages s LEFT JOIN reached r ON r.stage = s.stage
)
SELECT
  stage,
  users_reached,
  FLOOR(try_divide(100D * users_reached, NULLIF(FIRST_VALUE(users_reached) OVER (ORDER BY stage_order), 0)) * 100 + 0.5) / 100
    AS conversion_from_start_pct,
  FLOOR(try_divide(100D * users_reached, NULLIF(LAG(users_reached) OVER (ORDER BY stage_order), 0)) * 100 + 0.5) / 100
    AS conversion_from_previous_pct
FROM counted
ORDER BY stage_order
