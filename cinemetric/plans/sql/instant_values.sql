-- Latest non-stale value of every memory series every 15 s, five-minute lookback.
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
)
SELECT namespace, pod, container, image, ts_ms, value FROM inst
