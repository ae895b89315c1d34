-- Per key: INCR count, and value and seq of the highest-seq SET.
WITH ops AS (
  SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
         CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
)
SELECT key, count_if(op = 'INCR') AS incr_count,
       arg_max(CASE WHEN op = 'SET' THEN value END, CASE WHEN op = 'SET' THEN seq END) AS latest_value,
       max(CASE WHEN op = 'SET' THEN seq END) AS latest_seq
FROM ops WHERE op IN ('INCR', 'SET') GROUP BY key
