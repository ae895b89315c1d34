-- Share of GETs per UTC hour whose key has a write with a lower seq.
WITH ops AS (
  SELECT seq, ts, op, coalesce(key, 'testkey') AS key FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
),
writes AS (SELECT key, min(seq) AS first_seq FROM ops WHERE op <> 'GET' GROUP BY key)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS get_count,
       count_if(coalesce(first_seq < seq, false)) AS hit_count,
       count_if(coalesce(first_seq < seq, false)) / count(*) AS hit_ratio
FROM ops LEFT JOIN writes USING (key) WHERE op = 'GET' GROUP BY 1
