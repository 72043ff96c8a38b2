WITH e AS (SELECT c.user_id, c.ts, c.event_name, u.signup_date FROM clean_events c JOIN app_users u USING (user_id)),
first_sub AS (SELECT user_id, min(ts) AS start FROM e WHERE event_name = 'subscription_started' GROUP BY user_id),
spells AS (
  SELECT 'activation' AS outcome, u.signup_date AS start, (SELECT min(ts) FROM e WHERE e.user_id = u.user_id AND event_name = 'onboarding_completed' AND ts >= u.signup_date) AS happened FROM app_users u
  UNION ALL
  SELECT 'subscription', u.signup_date, (SELECT min(ts) FROM e WHERE e.user_id = u.user_id AND event_name = 'subscription_started' AND ts >= u.signup_date) FROM app_users u
  UNION ALL
  SELECT 'cancellation', f.start, (SELECT min(ts) FROM e WHERE e.user_id = f.user_id AND event_name = 'subscription_cancelled' AND ts >= f.start) FROM first_sub f
),
observed AS (SELECT *, (SELECT max(loaded_at) FROM app_events) AS last_load FROM spells),
hours AS (
  SELECT outcome, coalesce(happened <= last_load, false) AS seen,
         floor(date_diff('microsecond', start, CASE WHEN happened <= last_load THEN happened ELSE last_load END) / 3600000000)::BIGINT AS hour
  FROM observed WHERE start <= last_load
),
table_of_hours AS (SELECT outcome, hour, count(*) AS n, count_if(seen) AS n_events FROM hours GROUP BY outcome, hour),
risk AS (SELECT outcome, hour, n_events, sum(n) OVER (PARTITION BY outcome ORDER BY hour DESC)::BIGINT AS at_risk FROM table_of_hours)
SELECT outcome, hour, at_risk, n_events,
       product(1 - n_events::DOUBLE / at_risk) OVER (PARTITION BY outcome ORDER BY hour ROWS UNBOUNDED PRECEDING) AS share_without
FROM risk WHERE n_events > 0
