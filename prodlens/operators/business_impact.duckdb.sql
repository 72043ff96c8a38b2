WITH k AS (SELECT floor(count(*)::DOUBLE * 0.012::DOUBLE * 100 + 0.5) / 100 AS cost
           FROM clean_events WHERE event_name = 'ai_query_submitted'),
s AS (SELECT count_if(subscribed) AS pro, count_if(subscribed AND ai_adopter) AS sa,
             count_if(subscribed AND NOT ai_adopter) AS sn FROM user_features),
r AS (SELECT floor(pro::DOUBLE * 29.0::DOUBLE * 100 + 0.5) / 100 AS revenue FROM s)
SELECT s.pro AS total_pro_users, r.revenue AS total_monthly_revenue_usd, k.cost AS total_ai_cost_usd,
       floor(100.0::DOUBLE * k.cost / nullif(r.revenue, 0) * 100 + 0.5) / 100 AS ai_cost_as_pct_of_revenue,
       floor(100.0::DOUBLE * (r.revenue - k.cost) / nullif(k.cost, 0) * 10 + 0.5) / 10 AS roi_pct,
       s.sa AS subscribed_ai_adopters, s.sn AS subscribed_non_ai_adopters,
       'Revenue is all subscription revenue; it is not attributed to the assistant.' AS note
FROM s, r, k
