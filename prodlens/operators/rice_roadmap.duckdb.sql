WITH u AS (SELECT count(*) AS n FROM app_users),
r AS (SELECT stage, users_reached FROM funnel_counts),
sig AS (SELECT coalesce(abs(z) > 1.9599639845400536, false) AS significant FROM ab_significance),
items AS (
  SELECT * FROM (VALUES
    (0, 'onboarding', 'onboarding_started', NULL, 2.0, NULL, 2.0),
    (1, 'assistant_capabilities', 'ai_assistant_opened', NULL, 2.0, 0.6, 4.0),
    (2, 'response_latency', 'ai_assistant_opened', NULL, 1.0, 0.5, 3.0),
    (3, 'collaboration', NULL, 0.08, 0.5, 0.5, 3.0),
    (4, 'pricing_page', NULL, 1.0, 1.0, 0.4, 2.0)) AS t(o, initiative, stage, share, impact, conf, effort)
),
scored AS (
  SELECT i.o, i.initiative,
         CAST(CASE WHEN i.stage IS NOT NULL THEN coalesce(r.users_reached, u.n) ELSE floor(u.n * i.share::DOUBLE) END AS BIGINT) AS reach,
         i.impact::DOUBLE AS impact,
         coalesce(i.conf::DOUBLE, CASE WHEN sig.significant THEN 0.9 ELSE 0.4 END::DOUBLE) AS confidence,
         i.effort::DOUBLE AS effort,
         CASE WHEN i.conf IS NULL THEN 'experiment' ELSE 'estimate' END AS confidence_basis
  FROM items i LEFT JOIN r ON r.stage = i.stage CROSS JOIN u CROSS JOIN sig
)
SELECT initiative, reach, impact, confidence, effort, confidence_basis,
       floor(reach::DOUBLE * impact * confidence / effort * 10 + 0.5) / 10 AS rice_score
FROM scored
