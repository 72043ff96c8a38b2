WITH s AS (
  SELECT c.user_id, c.ts, c.event_name = 'subscription_cancelled' AS off FROM clean_events c SEMI JOIN app_users u ON c.user_id = u.user_id
  WHERE c.event_name IN ('subscription_started', 'subscription_cancelled')
),
months AS (SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS month FROM s),
state AS (
  SELECT m.month, s.user_id, NOT arg_max(off, (ts, off)) AS active
  FROM months m JOIN s ON s.ts < m.month + INTERVAL 1 MONTH GROUP BY m.month, s.user_id
),
paid AS (SELECT user_id, count_if(active) AS months FROM state GROUP BY user_id),
queries AS (SELECT user_id, count(*) AS n FROM clean_events WHERE event_name = 'ai_query_submitted' GROUP BY user_id),
summed AS (
  SELECT acquisition_channel, count(*) AS n_users, count_if(coalesce(p.months, 0) > 0) AS n_paying_users,
         coalesce(sum(p.months), 0)::BIGINT AS paid_months, coalesce(sum(q.n), 0)::BIGINT AS queries
  FROM app_users u LEFT JOIN paid p USING (user_id) LEFT JOIN queries q USING (user_id) GROUP BY acquisition_channel
)
SELECT acquisition_channel, n_users, n_paying_users, paid_months, paid_months * 29.0::DOUBLE AS revenue_usd, queries * 0.012::DOUBLE AS assistant_cost_usd,
       paid_months * 29.0::DOUBLE - queries * 0.012::DOUBLE AS margin_usd,
       (paid_months * 29.0::DOUBLE - queries * 0.012::DOUBLE) / n_users AS value_per_user_usd
FROM summed
