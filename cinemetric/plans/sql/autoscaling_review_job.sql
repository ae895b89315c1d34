-- Per UTC minute: operations, replicas, CPU use and wanted replicas (60 percent each, 1 to 4).
WITH s AS (
  SELECT DISTINCT ON (instance, job, cpu, mode, ts_ms) instance, job, cpu, mode, ts_ms, value
  FROM node_cpu_samples
),
d AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(ts_ms) OVER w AS prev_ts
  FROM s WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
  WINDOW w AS (PARTITION BY instance, job, cpu, mode ORDER BY ts_ms)
),
g AS (
  SELECT *, unnest(range(CAST(ceil(ts_ms / 15000.0) AS BIGINT) * 15000, ts_ms + 60000, 15000)) AS t
  FROM d
),
rates AS (
  SELECT instance, job, cpu, mode, t AS ts_ms,
         sum(CASE WHEN prev_ts > t - 60000
                  THEN CASE WHEN value < prev_value THEN value ELSE value - prev_value END
                  ELSE 0 END) / ((max(ts_ms) - min(ts_ms)) / 1000.0) AS rate
  FROM g GROUP BY instance, job, cpu, mode, t HAVING count(*) >= 2
),
util AS (SELECT ts_ms, 100 * (1 - avg(rate)) AS cpu_utilisation FROM rates WHERE mode = 'idle' GROUP BY ts_ms),
use AS (SELECT to_timestamp(ts_ms // 60000 * 60) AS minute, avg(cpu_utilisation) AS cpu_utilisation FROM util GROUP BY 1),
served AS (
  SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS minute, count(*) AS op_count, count(DISTINCT replica) AS replicas
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log) GROUP BY 1
)
SELECT minute, coalesce(op_count, 0) AS op_count, coalesce(replicas, 0) AS replicas, cpu_utilisation,
       CASE WHEN cpu_utilisation IS NOT NULL
            THEN CAST(least(greatest(ceil(coalesce(replicas, 0) * cpu_utilisation / 60), 1), 4) AS INTEGER) END AS wanted_replicas
FROM served FULL JOIN use USING (minute)
