-- Every log row with the service's argument defaults.
SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
       CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
FROM kv_ops_log
