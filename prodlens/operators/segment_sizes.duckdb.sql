WITH per_user AS (
  SELECT user_id, count(DISTINCT session_id) AS n_sessions, count(*) AS n_events FROM clean_events GROUP BY user_id
),
seg AS (
  SELECT f.user_id, f.subscribed, f.ai_adopter, coalesce(p.n_events, 0) AS n_events, coalesce(p.n_sessions, 0) AS n_sessions
  FROM user_features f LEFT JOIN per_user p ON f.user_id = p.user_id
),
m AS (SELECT median(n_sessions) AS m FROM seg WHERE n_events > 1),
tiers AS (
  SELECT CASE WHEN n_events <= 1 THEN 'Never activated'
              WHEN subscribed AND n_sessions >= m THEN 'Power users'
              WHEN ai_adopter AND n_sessions < m THEN 'AI adopters (light)'
              WHEN n_sessions >= m THEN 'Engaged non-AI'
              ELSE 'Explorers (low engagement)' END AS segment
  FROM seg, m
),
counts AS (SELECT segment, count(*) AS n_users FROM tiers GROUP BY segment)
SELECT segment, n_users, floor(100.0::DOUBLE * n_users / sum(n_users) OVER () * 10 + 0.5) / 10 AS share_pct,
       n_users = max(n_users) OVER () AS is_largest,
       CASE segment WHEN 'Never activated' THEN 'Never Activated' WHEN 'Power users' THEN 'Power Users'
                    WHEN 'AI adopters (light)' THEN 'Ai Adopters' WHEN 'Engaged non-AI' THEN 'Engaged Non-Ai'
                    ELSE 'Explorers' END AS display_segment
FROM counts
