-- Least-squares MiB-per-hour slope of each monitoring pod and its value one hour after the last time.
WITH s AS (
  SELECT DISTINCT ON (namespace, pod, coalesce(container, ''), coalesce(image, ''), ts_ms)
         namespace, pod, coalesce(container, '') AS container, coalesce(image, '') AS image, ts_ms, value
  FROM container_memory_samples
),
n AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY namespace, pod, container, image ORDER BY ts_ms) AS next_ts FROM s
),
inst AS (
  SELECT namespace, pod, container, image, value,
         unnest(range(CAST(ceil(ts_ms / 15000.0) AS BIGINT) * 15000,
                      least(coalesce(next_ts, ts_ms + 300000), ts_ms + 300000), 15000)) AS ts_ms
  FROM n WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
),
pod AS (
  SELECT pod, ts_ms, sum(value) / 1048576.0 AS memory_mib FROM inst
  WHERE namespace = 'monitoring' AND container <> '' AND image <> '' GROUP BY pod, ts_ms
)
SELECT pod, regr_slope(memory_mib, ts_ms / 3600000.0) AS slope_mib_per_hour,
       regr_intercept(memory_mib, ts_ms / 3600000.0)
         + regr_slope(memory_mib, ts_ms / 3600000.0) * ((max(ts_ms) + 3600000) / 3600000.0) AS forecast_mib
FROM pod GROUP BY pod HAVING count(*) >= 2
