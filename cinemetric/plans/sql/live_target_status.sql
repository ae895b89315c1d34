-- Newest sample of every scrape target.
SELECT job, instance, max(ts_ms) AS ts_ms, arg_max(value, ts_ms) AS up
FROM target_up_samples GROUP BY job, instance
