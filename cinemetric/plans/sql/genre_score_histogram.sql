-- Rows per genre and half-point score band.
WITH clean AS (
  SELECT movie_id, title, coalesce(original_title, '未知') AS original_title,
         TRY_CAST(trunc(year) AS INTEGER) AS year, rating_score, rating_count, collect_count,
         coalesce(genres, '未知') AS genres, coalesce(countries, '未知') AS countries,
         coalesce(directors, '未知') AS directors, coalesce(summary, '无简介') AS summary
  FROM movie_catalog
  WHERE year IS NOT NULL AND NOT (isnan(year) OR lower(CAST(year AS VARCHAR)) LIKE '%nan')
    AND rating_score IS NOT NULL AND NOT (isnan(rating_score) OR lower(CAST(rating_score AS VARCHAR)) LIKE '%nan')
    AND rating_score BETWEEN 0 AND 10
),
exploded AS (
  SELECT movie_id, title, year, rating_score, rating_count, genres, trim(g, ' ') AS genre
  FROM clean, unnest(string_split(genres, '/')) AS t(g)
)
SELECT genre, CAST(least(floor(rating_score / 0.5), 19) * 0.5 AS DOUBLE) AS band_start, count(*) AS movie_count
FROM exploded GROUP BY 1, 2 ORDER BY 1, 2
