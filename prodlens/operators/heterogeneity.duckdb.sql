WITH act AS (SELECT user_id, activated FROM user_features),
counts AS (
  SELECT u.device AS segment,
         count_if(u.experiment_group = 'control') AS na, count_if(u.experiment_group = 'control' AND a.activated) AS sa,
         count_if(u.experiment_group = 'treatment') AS nb, count_if(u.experiment_group = 'treatment' AND a.activated) AS sb
  FROM app_users u JOIN act a ON u.user_id = a.user_id WHERE u.device IS NOT NULL GROUP BY u.device
),
stats AS (
  SELECT segment, na, nb, sa::DOUBLE / na AS p1, sb::DOUBLE / nb AS p2, (sa + sb)::DOUBLE / (na + nb) AS pooled
  FROM counts WHERE na >= 30 AND nb >= 30
),
rows AS (
  SELECT floor(100.0::DOUBLE * (p2 - p1) * 100 + 0.5) / 100 AS lift,
         abs((p2 - p1) / nullif(sqrt(pooled * (1 - pooled) * (1.0 / na + 1.0 / nb)), 0)) > 1.9599639845400536 AS sig
  FROM stats
),
agg AS (
  SELECT count(*) AS n_segments, min(lift) AS min_lift_pp, max(lift) AS max_lift_pp, bool_or(lift <= 0) AS rev,
         bool_and(coalesce(sig, false)) AS all_significant
  FROM rows
)
SELECT n_segments, min_lift_pp, max_lift_pp, max_lift_pp - min_lift_pp AS spread_pp,
       CASE WHEN n_segments = 0 THEN 'insufficient' WHEN rev THEN 'reversed'
            WHEN max_lift_pp - min_lift_pp < 10 THEN 'consistent' ELSE 'varies' END AS verdict,
       all_significant
FROM agg
