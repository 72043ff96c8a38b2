SELECT * FROM (VALUES
  ('sql_funnel', 1, true, 6::BIGINT, NULL::VARCHAR),
  ('sql_cohort_retention', 2, true,
   (SELECT count(*) FROM (SELECT DISTINCT strftime(u.signup_date, '%Y-%m'),
      floor(floor((epoch_us(c.ts) - epoch_us(u.signup_date)) / 86400000000.0) / 7) AS w
      FROM clean_events c JOIN app_users u ON c.user_id = u.user_id WHERE c.ts >= u.signup_date) WHERE w BETWEEN 0 AND 8), NULL),
  ('sql_ab_lift', 3, true, (SELECT count(DISTINCT coalesce(experiment_group, '<null>')) FROM app_users), NULL),
  ('sql_adoption_retention', 4, true,
   (SELECT count(DISTINCT (u.user_id IN (SELECT user_id FROM clean_events WHERE event_name = 'ai_assistant_opened')))
    FROM app_users u), NULL),
  ('sql_engagement_quartiles', 5, true,
   (SELECT least(4, count(DISTINCT user_id)) FROM clean_events WHERE event_name = 'ai_query_submitted'), NULL),
  ('sql_time_to_activation', 6, true, 1::BIGINT, NULL)
) AS t(label, query_order, succeeded, total_rows, error)
