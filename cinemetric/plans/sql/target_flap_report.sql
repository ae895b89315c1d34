-- Target-hours with at least two status flips between consecutive 15 s evaluations.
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
,
flips AS (
  SELECT *, lag(ts_ms) OVER w AS prev_ts, lag(up) OVER w AS prev_up
  FROM status WINDOW w AS (PARTITION BY job, instance ORDER BY ts_ms)
)
SELECT job, instance, ts_ms // 3600000 * 3600000 AS hour_ms,
       count_if(prev_ts = ts_ms - 15000 AND prev_up <> up) AS changes,
       count_if(up = 0) AS down_evals, count(*) AS evals
FROM flips GROUP BY 1, 2, 3 HAVING count_if(prev_ts = ts_ms - 15000 AND prev_up <> up) >= 2
