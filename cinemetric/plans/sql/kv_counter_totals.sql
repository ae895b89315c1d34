-- INCR operations per key.
WITH ops AS (
  SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
         CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
)
SELECT key, count(*) AS incr_count FROM ops WHERE op = 'INCR' GROUP BY key
