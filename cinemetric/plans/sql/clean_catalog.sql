-- Clean catalogue rows: usable year and score in [0, 10], text defaults, year truncated to int.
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
SELECT * FROM clean
