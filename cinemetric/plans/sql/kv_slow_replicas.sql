-- Per replica and UTC hour of ts: operations, those more than 60 s late to the log, late share.
WITH ops AS (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
SELECT replica, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS op_count,
       count_if(epoch_us(received_at) - epoch_us(ts) > 60000000) AS late_count,
       count_if(epoch_us(received_at) - epoch_us(ts) > 60000000) / count(*) AS late_share
FROM ops GROUP BY 1, 2 ORDER BY 1, 2
