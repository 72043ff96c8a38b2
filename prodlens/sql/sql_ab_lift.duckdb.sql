WITH arms AS (
  SELECT u.experiment_group, count(*) AS n_users, count_if(coalesce(f.activated, false)) AS n_activated
  FROM app_users u LEFT JOIN user_flags f ON u.user_id = f.user_id GROUP BY u.experiment_group
),
rated AS (SELECT *, floor(100.0::DOUBLE * n_activated / n_users * 100 + 0.5) / 100 AS activation_rate_pct FROM arms)
SELECT experiment_group, n_users, n_activated, activation_rate_pct,
       floor((activation_rate_pct - min(activation_rate_pct) OVER ()) * 100 + 0.5) / 100 AS absolute_lift_vs_control_pp
FROM rated
