-- Day-30 retention of assistant adopters against non-adopters by whole elapsed days since signup
-- (truncated toward zero). The log is read once, into a row per user and calendar day. A day's events lie
-- at most two neighbouring elapsed days after signup, so its first and last event tell whether 30 is among them.
SELECT IF(adopted, 'AI adopter', 'Non-adopter') AS segment,
       COUNT(*) AS n_users,
       COUNT_IF(came_back) AS retained_day_30,
       FLOOR(100D * COUNT_IF(came_back) / COUNT(*) * 100 + 0.5) / 100 AS retention_day_30_pct
FROM (
  SELECT u.user_id,
         COALESCE(BOOL_OR(d.opened), FALSE) AS adopted,
         COALESCE(BOOL_OR(30 BETWEEN timestampdiff(DAY, u.signup_date, d.first_ts)
                                 AND timestampdiff(DAY, u.signup_date, d.last_ts)), FALSE) AS came_back
  FROM {users} u
  LEFT JOIN (SELECT user_id, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
                    BOOL_OR(event_name = 'ai_assistant_opened') AS opened
             FROM {events} GROUP BY user_id, to_date(timestamp)) d
    ON d.user_id = u.user_id
  GROUP BY u.user_id
)
GROUP BY adopted
ORDER BY segment
