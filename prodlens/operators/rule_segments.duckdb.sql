WITH per_user AS (
  SELECT user_id, count(DISTINCT session_id) AS n_sessions, count(*) AS n_events FROM clean_events GROUP BY user_id
),
seg AS (
  SELECT f.user_id, f.subscribed, f.ai_adopter, CAST(coalesce(p.n_events, 0) AS BIGINT) AS n_events,
         CAST(coalesce(p.n_sessions, 0) AS BIGINT) AS n_sessions
  FROM user_features f LEFT JOIN per_user p ON f.user_id = p.user_id
),
m AS (SELECT median(n_sessions) AS m FROM seg WHERE n_events > 1)
SELECT user_id, n_events, n_sessions, subscribed, ai_adopter,
       CASE WHEN n_events <= 1 THEN 'Never activated'
            WHEN subscribed AND n_sessions >= m THEN 'Power users'
            WHEN ai_adopter AND n_sessions < m THEN 'AI adopters (light)'
            WHEN n_sessions >= m THEN 'Engaged non-AI'
            ELSE 'Explorers (low engagement)' END AS rule_based_segment
FROM seg, m
