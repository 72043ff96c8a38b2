WITH q AS (SELECT count(*)::DOUBLE * 0.012::DOUBLE AS cost FROM clean_events WHERE event_name = 'ai_query_submitted'),
f AS (SELECT count(*) AS n, count_if(ai_adopter) AS a, count_if(ai_adopter AND subscribed) AS sa FROM user_features)
SELECT floor(cost * 100 + 0.5) / 100 AS total_ai_cost_usd,
       floor(cost / nullif(n, 0) * 10000 + 0.5) / 10000 AS cost_per_user_usd,
       floor(cost / nullif(a, 0) * 10000 + 0.5) / 10000 AS cost_per_adopter_usd,
       floor(cost / nullif(sa, 0) * 10000 + 0.5) / 10000 AS cost_per_subscribed_ai_adopter_usd,
       0.012::DOUBLE AS cost_per_query_usd_assumption
FROM q, f
