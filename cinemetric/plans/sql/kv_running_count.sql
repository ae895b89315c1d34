-- The running count each INCR returned.
WITH ops AS (
  SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
         CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
)
SELECT seq, key, count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM ops WHERE op = 'INCR'
