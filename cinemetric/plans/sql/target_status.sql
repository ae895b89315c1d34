-- Latest non-stale scrape status of every target every 15 s, five-minute lookback.
WITH s AS (
  SELECT DISTINCT ON (job, instance, ts_ms) job, instance, ts_ms, value FROM target_up_samples
),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY job, instance ORDER BY ts_ms) AS next_ts FROM s),
status AS (
  SELECT job, instance,
         unnest(range(CAST(ceil(ts_ms / 15000.0) AS BIGINT) * 15000,
                      least(coalesce(next_ts, ts_ms + 300000), ts_ms + 300000), 15000)) AS ts_ms,
         value AS up
  FROM n WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
)
SELECT * FROM status
