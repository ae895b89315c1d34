-- Per UTC hour of ts: operations, operations over 60 s late, largest lag in seconds.
WITH ops AS (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS op_count,
       count_if(epoch_us(received_at) - epoch_us(ts) > 60000000) AS late_count,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lag_seconds
FROM ops GROUP BY 1 ORDER BY 1
