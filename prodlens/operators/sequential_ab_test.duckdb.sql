WITH people AS (
  SELECT u.experiment_group = 'treatment' AS treated, CAST(u.signup_date AS DATE) AS signup,
         (SELECT CAST(min(ts) AS DATE) FROM clean_events c WHERE c.user_id = u.user_id AND event_name = 'onboarding_completed') AS activation
  FROM app_users u WHERE u.experiment_group IN ('control', 'treatment')
),
days AS (SELECT CAST(unnest(generate_series(min(signup), greatest(max(signup), max(activation)), INTERVAL 1 DAY)) AS DATE) AS day FROM people),
counted AS (
  SELECT day, count_if(NOT treated) AS n_control, count_if(treated) AS n_treatment,
         count_if(NOT treated AND activation <= day) AS control_activated, count_if(treated AND activation <= day) AS treatment_activated
  FROM days JOIN people ON signup <= day GROUP BY day
),
rates AS (
  SELECT *, control_activated::DOUBLE / nullif(n_control, 0) AS p1, treatment_activated::DOUBLE / nullif(n_treatment, 0) AS p2,
         (control_activated + treatment_activated)::DOUBLE / (n_control + n_treatment) AS p
  FROM counted
),
spread AS (SELECT *, p * (1 - p) * (1.0::DOUBLE / nullif(n_control, 0) + 1.0::DOUBLE / nullif(n_treatment, 0)) AS v FROM rates)
SELECT day, n_control, n_treatment, control_activated, treatment_activated, 100 * (p2 - p1) AS absolute_lift_pp,
       coalesce(least(1, 1 / max(CASE WHEN v > 0 THEN sqrt(v / (v + 0.0025)) * exp(0.0025 * (p2 - p1) ** 2 / (2 * v * (v + 0.0025))) END) OVER (ORDER BY day)), 1)::DOUBLE AS p_value
FROM spread
