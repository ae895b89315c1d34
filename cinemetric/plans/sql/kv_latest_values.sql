-- Value and seq of each key's highest-seq SET.
WITH ops AS (
  SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
         CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
)
SELECT key, arg_max(value, seq) AS value, max(seq) AS seq FROM ops WHERE op = 'SET' GROUP BY key
