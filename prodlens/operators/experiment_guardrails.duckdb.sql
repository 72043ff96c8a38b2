WITH turns AS (
  SELECT user_id, ts, event_name, lead(event_name) OVER w AS next_name, lead(ts) OVER w AS next_ts
  FROM clean_events WHERE event_name IN ('ai_query_submitted', 'ai_response_received')
  WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, event_name)
),
q AS (
  SELECT u.experiment_group, CASE WHEN next_name = 'ai_response_received' THEN epoch_us(next_ts) - epoch_us(ts) END AS latency
  FROM turns t JOIN app_users u ON t.user_id = u.user_id WHERE event_name = 'ai_query_submitted'
),
a AS (SELECT experiment_group, count(*) AS nq, count(latency) AS na, median(latency) / 1e6 AS med FROM q GROUP BY 1)
SELECT g.experiment_group, (SELECT count(*) FROM app_users u WHERE u.experiment_group = g.experiment_group) AS n_users,
       coalesce(nq, 0) AS n_queries, coalesce(na, 0) AS n_answered,
       floor(100.0::DOUBLE * (nq - na) / nq * 100 + 0.5) / 100 AS unanswered_pct, med AS median_latency_seconds,
       floor(coalesce(nq, 0) * 0.012::DOUBLE / nullif((SELECT count(*) FROM app_users u WHERE u.experiment_group = g.experiment_group), 0) * 10000 + 0.5) / 10000 AS cost_per_user_usd
FROM (VALUES ('control'), ('treatment')) g(experiment_group) LEFT JOIN a ON a.experiment_group = g.experiment_group
