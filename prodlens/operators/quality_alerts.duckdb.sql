SELECT measure, loaded_at, n_rows, n_faulty, expected, score FROM (
  WITH RECURSIVE firsts AS (SELECT min(loaded_at) AS loaded_at FROM app_events GROUP BY event_id),
  loads AS (
    SELECT loaded_at, count(*) AS n_rows, count(*) - (SELECT count(*) FROM firsts f WHERE f.loaded_at = e.loaded_at) AS n_repeated,
           count_if(user_id IS NULL) AS n_missing_user, count_if("timestamp" IS NULL) AS n_null_time,
           count_if("timestamp" < TIMESTAMP '2020-01-01' OR "timestamp" >= TIMESTAMP '2030-01-01') AS n_invalid_time,
           count_if("timestamp" >= TIMESTAMP '2020-01-01' AND "timestamp" < TIMESTAMP '2030-01-01' AND "timestamp" < loaded_at - INTERVAL 2 HOUR) AS n_late
    FROM app_events e GROUP BY loaded_at
  ),
  measured AS (UNPIVOT loads ON n_repeated, n_missing_user, n_null_time, n_invalid_time, n_late INTO NAME measure VALUE n_faulty),
  usual AS (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY loaded_at) AS i, loaded_at >= min(loaded_at) OVER () + INTERVAL 28 DAY AS counts,
           n_rows * (coalesce(sum(n_faulty) OVER w, 0) + 1)::DOUBLE / (coalesce(sum(n_rows) OVER w, 0) + 100) AS expected
    FROM measured
    WINDOW w AS (PARTITION BY measure, dayofweek(loaded_at), hour(loaded_at) ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  ),
  scored AS (
    SELECT measure, i, 0::DOUBLE AS score FROM usual WHERE i = 1
    UNION ALL
    SELECT u.measure, u.i, CASE WHEN u.counts THEN greatest(0, CASE WHEN s.score >= 15 THEN 0 ELSE s.score END + u.n_faulty * ln(10) - 9 * u.expected) ELSE 0 END
    FROM scored s JOIN usual u ON u.measure = s.measure AND u.i = s.i + 1
  )
  SELECT * FROM usual JOIN scored USING (measure, i) WHERE score >= 15
)
