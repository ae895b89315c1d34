-- Each GET with its key's final SET value.
WITH ops AS (
  SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
         CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
),
latest AS (SELECT key, arg_max(value, seq) AS value FROM ops WHERE op = 'SET' GROUP BY key)
SELECT g.seq, g.key, l.value FROM ops g LEFT JOIN latest l ON g.key = l.key WHERE g.op = 'GET'
