-- The ten keys with most operations.
WITH ops AS (
  SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
         CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, key) AS INTEGER) AS rank, key, count(*) AS op_count
FROM ops GROUP BY key ORDER BY op_count DESC, key LIMIT 10
