WITH q AS (SELECT count_if(event_name = 'ai_query_submitted') AS q, count_if(event_name = 'ai_response_received') AS r,
                  count_if(event_name = 'ai_response_rated') AS rt FROM clean_events),
f AS (SELECT count(*) AS n, count_if(ai_adopter) AS a, count_if(ai_adopter AND subscribed) AS sa,
             avg(CASE WHEN ai_adopter THEN ai_query_count END) AS avg_q FROM user_features),
c AS (SELECT q.q::DOUBLE * 0.012::DOUBLE AS cost FROM q)
SELECT floor(100.0::DOUBLE * f.a / nullif(f.n, 0) * 100 + 0.5) / 100 AS ai_adoption_pct, f.a AS n_adopters,
       floor(f.avg_q * 100 + 0.5) / 100 AS avg_queries_per_adopter,
       q.q AS ai_queries_total, q.r AS ai_responses_total,
       floor(100.0::DOUBLE * q.r / nullif(q.q, 0) * 100 + 0.5) / 100 AS response_rate_pct,
       floor(100.0::DOUBLE * q.rt / nullif(q.r, 0) * 100 + 0.5) / 100 AS rating_rate_pct,
       floor(c.cost * 100 + 0.5) / 100 AS total_ai_cost_usd,
       floor(c.cost / nullif(f.n, 0) * 10000 + 0.5) / 10000 AS cost_per_user_usd,
       floor(c.cost / nullif(f.a, 0) * 10000 + 0.5) / 10000 AS cost_per_adopter_usd,
       floor(c.cost / nullif(f.sa, 0) * 10000 + 0.5) / 10000 AS cost_per_subscribed_ai_adopter_usd,
       0.012::DOUBLE AS cost_per_query_usd_assumption
FROM q, f, c
