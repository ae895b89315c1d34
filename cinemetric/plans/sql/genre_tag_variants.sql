-- Genre spellings that differ only in case or surrounding Unicode whitespace.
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
norm AS (
  SELECT genre, translate(lower(regexp_replace(genre,
      '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g')), 'ςſ', 'σs') AS normalized
  FROM exploded
)
SELECT normalized, list_sort(list(DISTINCT genre)) AS variants, count(*) AS rows
FROM norm GROUP BY normalized HAVING count(DISTINCT genre) >= 2 ORDER BY normalized
