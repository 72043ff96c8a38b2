-- Activation per experiment arm value (NULL and holdout included), with each arm's rounded rate
-- minus the lowest rounded rate over all arms.
WITH activated AS (
  SELECT DISTINCT user_id FROM {events} WHERE event_name = 'onboarding_completed'
),
arms AS (
  SELECT u.experiment_group, COUNT(*) AS n_users, COUNT(a.user_id) AS n_activated
  FROM {users} u LEFT JOIN activated a ON u.user_id = a.user_id
  GROUP BY u.experiment_group
),
rated AS (
  SELECT experiment_group, n_users, n_activated,
         FLOOR(100D * n_activated / n_users * 100 + 0.5) / 100 AS activation_rate_pct
  FROM arms
)
SELECT experiment_group, n_users, n_activated, activation_rate_pct,
       FLOOR((activation_rate_pct - MIN(activation_rate_pct) OVER ()) * 100 + 0.5) / 100
         AS absolute_lift_vs_control_pp
FROM rated
ORDER BY experiment_group
