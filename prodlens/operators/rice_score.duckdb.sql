WITH u AS (SELECT count(*) AS n FROM app_users),
reach_by_stage AS (SELECT event_name AS stage, count(DISTINCT user_id) AS users FROM clean_events GROUP BY event_name),
sig AS (SELECT coalesce(abs(z) > 1.9599639845400536, false) AS significant FROM ab_significance),
scored AS (
  SELECT i.initiative_id, i.name,
         CAST(CASE WHEN i.reach_stage = 'signup' THEN u.n
                   WHEN i.reach_stage IS NOT NULL THEN coalesce(r.users, 0)
                   ELSE coalesce(floor(i.reach_share * u.n), 0) END AS BIGINT) AS reach,
         i.impact, coalesce(i.confidence, CASE WHEN sig.significant THEN 0.9 ELSE 0.4 END) AS confidence, i.effort,
         CASE WHEN i.confidence IS NULL THEN 'experiment' ELSE 'estimate' END AS confidence_basis
  FROM initiatives i LEFT JOIN reach_by_stage r ON r.stage = i.reach_stage CROSS JOIN u CROSS JOIN sig
)
SELECT initiative_id, name, reach, impact, confidence, effort, confidence_basis,
       floor(reach::DOUBLE * impact * confidence / effort * 10 + 0.5) / 10 AS rice_score
FROM scored
