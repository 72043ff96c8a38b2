WITH act AS (SELECT user_id, activated FROM user_features),
long AS (
  SELECT 'device' AS attribute, u.device AS segment, u.experiment_group AS g, a.activated
    FROM app_users u JOIN act a ON u.user_id = a.user_id
  UNION ALL SELECT 'acquisition_channel', u.acquisition_channel, u.experiment_group, a.activated
    FROM app_users u JOIN act a ON u.user_id = a.user_id
  UNION ALL SELECT 'country', u.country, u.experiment_group, a.activated FROM app_users u JOIN act a ON u.user_id = a.user_id
  UNION ALL SELECT 'age_group', u.age_group, u.experiment_group, a.activated FROM app_users u JOIN act a ON u.user_id = a.user_id
),
counts AS (
  SELECT attribute, segment, count_if(g = 'control') AS na, count_if(g = 'control' AND activated) AS sa,
         count_if(g = 'treatment') AS nb, count_if(g = 'treatment' AND activated) AS sb
  FROM long WHERE segment IS NOT NULL GROUP BY attribute, segment
),
stats AS (
  SELECT attribute, na, nb, sa::DOUBLE / na AS p1, sb::DOUBLE / nb AS p2, (sa + sb)::DOUBLE / (na + nb) AS pooled
  FROM counts WHERE na >= 30 AND nb >= 30
),
rows AS (
  SELECT attribute, floor(100.0::DOUBLE * (p2 - p1) * 100 + 0.5) / 100 AS lift,
         abs((p2 - p1) / nullif(sqrt(pooled * (1 - pooled) * (1.0 / na + 1.0 / nb)), 0)) > 1.9599639845400536 AS sig
  FROM stats
),
attrs AS (SELECT * FROM (VALUES ('device', 1), ('acquisition_channel', 2), ('country', 3), ('age_group', 4)) AS a(attribute, o)),
agg AS (
  SELECT a.attribute, a.o, count(r.lift) AS n_segments, min(r.lift) AS min_lift_pp, max(r.lift) AS max_lift_pp,
         bool_or(r.lift <= 0) AS rev, bool_and(coalesce(r.sig, false)) AS all_significant
  FROM attrs a LEFT JOIN rows r ON r.attribute = a.attribute GROUP BY a.attribute, a.o
)
SELECT attribute, n_segments, min_lift_pp, max_lift_pp, max_lift_pp - min_lift_pp AS spread_pp,
       CASE WHEN n_segments = 0 THEN 'insufficient' WHEN rev THEN 'reversed'
            WHEN max_lift_pp - min_lift_pp < 10 THEN 'consistent' ELSE 'varies' END AS verdict,
       CASE WHEN n_segments = 0 THEN NULL ELSE all_significant END AS all_significant
FROM agg
