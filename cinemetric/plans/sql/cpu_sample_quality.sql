-- Per CPU series: rows, repeated rows, distinct timestamps, NaN timestamps, gaps over 30 s, largest gap.
WITH per_ts AS (
  SELECT instance, job, cpu, mode, ts_ms, count(*) AS rows, count(DISTINCT value) AS distinct_rows,
         bool_or((isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')) AS is_nan
  FROM node_cpu_samples GROUP BY instance, job, cpu, mode, ts_ms
),
gaps AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY instance, job, cpu, mode ORDER BY ts_ms) AS gap FROM per_ts
)
SELECT instance, job, cpu, mode, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(rows) - sum(distinct_rows) AS BIGINT) AS repeated_rows, count(*) AS samples,
       count_if(is_nan) AS nan_samples, count_if(gap > 30000) AS gaps, coalesce(max(gap), 0) AS max_gap_ms
FROM gaps GROUP BY instance, job, cpu, mode
