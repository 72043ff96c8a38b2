SELECT (SELECT count(*) FROM app_events) AS raw_events, (SELECT count(*) FROM clean_events) AS clean_events,
       (SELECT count(*) FROM app_events) - (SELECT count(*) FROM clean_events) AS removed_events
