WITH segs AS (SELECT DISTINCT platform AS segment FROM clean_events WHERE platform IS NOT NULL),
counts AS (
  SELECT g.segment, s.stage_order, s.stage,
         CAST((SELECT count(DISTINCT c.user_id) FROM clean_events c
               WHERE c.platform = g.segment AND c.event_name = s.stage) AS BIGINT) AS users_reached
  FROM segs g CROSS JOIN stages s
)
SELECT segment, stage_order, stage, users_reached,
       CASE WHEN lag(users_reached) OVER w IS NULL OR lag(users_reached) OVER w = 0 THEN 100.0::DOUBLE
            ELSE floor(100.0::DOUBLE * users_reached / lag(users_reached) OVER w * 100 + 0.5) / 100 END
         AS conversion_from_previous_pct,
       CASE WHEN first_value(users_reached) OVER w = 0 THEN 0.0::DOUBLE
            ELSE floor(100.0::DOUBLE * users_reached / first_value(users_reached) OVER w * 100 + 0.5) / 100 END
         AS conversion_from_start_pct
FROM counts
WINDOW w AS (PARTITION BY segment ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
