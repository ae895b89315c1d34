-- Five best rows per country among rows with at least 5,000 votes, unknown country excluded.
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
tokens AS (
  SELECT trim(t, ' ') AS country, movie_id, title, rating_score, rating_count
  FROM clean, unnest(string_split(countries, '/')) AS u(t)
  WHERE rating_count >= 5000
),
ranked AS (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY rating_score DESC,
                  rating_count DESC, movie_id ASC NULLS LAST) AS INTEGER) AS rank_in_country,
         movie_id, title, rating_score, rating_count
  FROM tokens WHERE country <> '未知'
)
SELECT * FROM ranked WHERE rank_in_country <= 5 ORDER BY country, rank_in_country
