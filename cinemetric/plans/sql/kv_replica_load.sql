-- Operations per replica by kind and its share of all operations.
WITH ops AS (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
SELECT replica, count_if(op = 'INCR') AS incr_count, count_if(op = 'SET') AS set_count,
       count_if(op = 'GET') AS get_count, count(*) AS total_count,
       count(*) / (SELECT count(*) FROM ops) AS share
FROM ops GROUP BY replica ORDER BY replica
