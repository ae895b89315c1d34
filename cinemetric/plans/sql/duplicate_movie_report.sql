-- Movie ids listed more than once, with their number of distinct full-row versions.
WITH versions AS (
  SELECT movie_id, count(*) AS n
  FROM movie_catalog WHERE movie_id IS NOT NULL
  GROUP BY movie_id, title, original_title, year, rating_score, rating_count, collect_count, genres, countries, directors, summary
)
SELECT movie_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions
FROM versions GROUP BY movie_id HAVING sum(n) >= 2
