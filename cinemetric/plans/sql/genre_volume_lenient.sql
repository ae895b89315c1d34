-- Genre volume without a score range check, with Unicode-stripped tags and counts of known ids.
WITH kept AS (
  SELECT movie_id, rating_score, coalesce(genres, '未知') AS genres
  FROM movie_catalog
  WHERE year IS NOT NULL AND NOT (isnan(year) OR lower(CAST(year AS VARCHAR)) LIKE '%nan') AND rating_score IS NOT NULL AND NOT (isnan(rating_score) OR lower(CAST(rating_score AS VARCHAR)) LIKE '%nan')
),
tags AS (
  SELECT movie_id, rating_score, regexp_replace(g,
      '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g') AS genre
  FROM kept, unnest(string_split(genres, '/')) AS t(g)
)
SELECT genre, count(movie_id) AS movie_count, avg(rating_score) AS avg_rating
FROM tags GROUP BY genre ORDER BY movie_count DESC, genre
