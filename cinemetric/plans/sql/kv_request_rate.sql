-- Operations per UTC minute of ts and kind.
SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS minute, op, count(*) AS op_count
FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log) GROUP BY 1, 2 ORDER BY 1, 2
