SELECT stage_order, stage, users_reached, conversion_from_previous_pct FROM funnel_rows
ORDER BY conversion_from_previous_pct, stage_order LIMIT 1
