SELECT stage, users_reached,
       floor(100.0::DOUBLE * users_reached / nullif(first_value(users_reached) OVER w, 0) * 100 + 0.5) / 100 AS conversion_from_start_pct,
       floor(100.0::DOUBLE * users_reached / nullif(lag(users_reached) OVER w, 0) * 100 + 0.5) / 100 AS conversion_from_previous_pct
FROM funnel_counts
WINDOW w AS (ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
