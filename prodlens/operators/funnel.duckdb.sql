SELECT stage_order, stage, users_reached, conversion_from_previous_pct, conversion_from_start_pct FROM funnel_rows
