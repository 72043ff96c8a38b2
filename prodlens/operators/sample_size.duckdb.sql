WITH act AS (SELECT user_id, activated FROM user_features),
base AS (
  SELECT u.device AS segment,
         count_if(u.experiment_group = 'control')::DOUBLE AS n,
         count_if(u.experiment_group = 'control' AND a.activated)::DOUBLE AS s
  FROM app_users u JOIN act a ON u.user_id = a.user_id
  WHERE u.device IS NOT NULL GROUP BY u.device
),
grid AS (
  SELECT b.segment, e.effect, b.s / nullif(b.n, 0) AS p1
  FROM base b CROSS JOIN (VALUES (0.01::DOUBLE), (0.02::DOUBLE), (0.05::DOUBLE), (0.10::DOUBLE)) AS e(effect)
)
SELECT segment, effect, p1 AS baseline_rate,
       CASE WHEN p1 IS NULL OR effect = 0 OR p1 + effect < 0 OR p1 + effect > 1 THEN NULL
            ELSE CAST(ceil(pow(1.9599639845400536 * sqrt(2 * ((p1 + p1 + effect) / 2) * (1 - (p1 + p1 + effect) / 2))
                              + 0.8416212335729144 * sqrt(p1 * (1 - p1) + (p1 + effect) * (1 - (p1 + effect))), 2)
                          / pow((p1 + effect) - p1, 2)) AS BIGINT) END AS n_per_arm
FROM grid
