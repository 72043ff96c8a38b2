WITH q AS (
  SELECT count(*) AS total_events,
         count(*) - (count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END)) AS duplicate_events,
         count_if(user_id IS NULL) AS missing_user_ids,
         count_if("timestamp" IS NOT NULL AND ("timestamp" < TIMESTAMP '2020-01-01 00:00:00'
                  OR "timestamp" >= TIMESTAMP '2030-01-01 00:00:00')) AS invalid_timestamps,
         (SELECT count(*) FROM app_events e JOIN app_users u ON e.user_id = u.user_id
          WHERE e."timestamp" < u.signup_date) AS events_before_signup
  FROM app_events
)
SELECT total_events,
       duplicate_events, floor(100.0::DOUBLE * duplicate_events / nullif(total_events, 0) * 1000 + 0.5) / 1000 AS duplicate_events_pct,
       missing_user_ids, floor(100.0::DOUBLE * missing_user_ids / nullif(total_events, 0) * 1000 + 0.5) / 1000 AS missing_user_ids_pct,
       invalid_timestamps, floor(100.0::DOUBLE * invalid_timestamps / nullif(total_events, 0) * 1000 + 0.5) / 1000 AS invalid_timestamps_pct,
       events_before_signup, floor(100.0::DOUBLE * events_before_signup / nullif(total_events, 0) * 1000 + 0.5) / 1000 AS events_before_signup_pct
FROM q
