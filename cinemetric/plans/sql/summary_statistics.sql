-- Typed summary statistics of the numeric clean columns, one row per column.
WITH clean AS (
  SELECT movie_id, title, coalesce(original_title, '未知') AS original_title,
         TRY_CAST(trunc(year) AS INTEGER) AS year, rating_score, rating_count, collect_count,
         coalesce(genres, '未知') AS genres, coalesce(countries, '未知') AS countries,
         coalesce(directors, '未知') AS directors, coalesce(summary, '无简介') AS summary
  FROM movie_catalog
  WHERE year IS NOT NULL AND NOT (isnan(year) OR lower(CAST(year AS VARCHAR)) LIKE '%nan')
    AND rating_score IS NOT NULL AND NOT (isnan(rating_score) OR lower(CAST(rating_score AS VARCHAR)) LIKE '%nan')
    AND rating_score BETWEEN 0 AND 10
)
SELECT 'year' AS "column", count(year) AS count, avg(year) AS mean, stddev_samp(year) AS stddev,
       CAST(min(year) AS DOUBLE) AS min, CAST(max(year) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'rating_score', count(rating_score), avg(rating_score), stddev_samp(rating_score),
       min(rating_score), max(rating_score) FROM clean
UNION ALL
SELECT 'rating_count', count(rating_count), avg(rating_count), stddev_samp(rating_count),
       CAST(min(rating_count) AS DOUBLE), CAST(max(rating_count) AS DOUBLE) FROM clean
UNION ALL
SELECT 'collect_count', count(collect_count), avg(collect_count), stddev_samp(collect_count),
       CAST(min(collect_count) AS DOUBLE), CAST(max(collect_count) AS DOUBLE) FROM clean
