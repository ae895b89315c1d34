-- Tag occurrences behind the different genre counts of the strict and the lenient report.
WITH kept AS (
  SELECT movie_id, rating_score, coalesce(genres, '未知') AS genres
  FROM movie_catalog
  WHERE year IS NOT NULL AND NOT (isnan(year) OR lower(CAST(year AS VARCHAR)) LIKE '%nan') AND rating_score IS NOT NULL AND NOT (isnan(rating_score) OR lower(CAST(rating_score AS VARCHAR)) LIKE '%nan')
),
tokens AS (
  SELECT movie_id IS NOT NULL AS has_id, rating_score BETWEEN 0 AND 10 AS in_range, trim(g, ' ') AS cluster, regexp_replace(g,
      '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g') AS script
  FROM kept, unnest(string_split(genres, '/')) AS t(g)
),
strict AS (
  SELECT cluster AS genre, count(*) AS cluster_count, count(*) FILTER (WHERE NOT has_id) AS no_id, count(*) FILTER (WHERE has_id AND script <> cluster) AS moved_out
  FROM tokens WHERE in_range GROUP BY 1
),
lenient AS (
  SELECT script AS genre, count(*) FILTER (WHERE has_id) AS script_count, count(*) FILTER (WHERE has_id AND NOT in_range) AS out_of_range,
         count(*) FILTER (WHERE has_id AND in_range AND script <> cluster) AS moved_in
  FROM tokens GROUP BY 1
)
SELECT genre, coalesce(cluster_count, 0) AS cluster_count, coalesce(script_count, 0) AS script_count, coalesce(out_of_range, 0) AS out_of_range,
       coalesce(no_id, 0) AS no_id, coalesce(moved_in, 0) AS moved_in, coalesce(moved_out, 0) AS moved_out
FROM strict FULL JOIN lenient USING (genre)
