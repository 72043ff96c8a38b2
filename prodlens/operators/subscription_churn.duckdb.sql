WITH s AS (
  SELECT c.user_id, c.ts, c.event_name = 'subscription_cancelled' AS off FROM clean_events c SEMI JOIN app_users u ON c.user_id = u.user_id
  WHERE c.event_name IN ('subscription_started', 'subscription_cancelled')
),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
state AS (
  SELECT m.month, s.user_id,
         coalesce(NOT arg_max(off, (ts, off)) FILTER (WHERE ts < m.month), false) AS was,
         coalesce(NOT arg_max(off, (ts, off)) FILTER (WHERE ts < m.month + INTERVAL 1 MONTH), false) AS is_now
  FROM months m CROSS JOIN s GROUP BY m.month, s.user_id
)
SELECT month, count_if(is_now AND NOT was) AS new_subscribers, count_if(was AND NOT is_now) AS churned_subscribers,
       count_if(is_now) AS active_subscribers,
       CASE WHEN count_if(was) > 0 THEN floor(100.0::DOUBLE * count_if(was AND NOT is_now) / count_if(was) * 100 + 0.5) / 100 END AS churn_rate_pct,
       count_if(is_now) * 29.0::DOUBLE AS monthly_revenue_usd
FROM state GROUP BY month
