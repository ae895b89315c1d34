-- Genre pairs carried together by at least 20 movies, with lift and mean score.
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
),
carried AS (SELECT DISTINCT movie_id, genre FROM exploded WHERE movie_id IS NOT NULL AND genre NOT IN ('', '未知')),
single AS (SELECT genre, count(*) AS n FROM carried GROUP BY genre),
scores AS (SELECT movie_id, avg(rating_score) AS score FROM clean GROUP BY movie_id),
pairs AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count, avg(score) AS avg_rating
  FROM carried a JOIN carried b ON a.movie_id = b.movie_id AND a.genre < b.genre JOIN scores s ON s.movie_id = a.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT genre_a, genre_b, movie_count,
       movie_count * (SELECT count(DISTINCT movie_id) FROM carried) / (CAST(x.n AS DOUBLE) * y.n) AS lift, avg_rating
FROM pairs JOIN single x ON x.genre = genre_a JOIN single y ON y.genre = genre_b
