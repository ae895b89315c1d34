-- Missing values per catalogue column: null or NaN for doubles, null or blank text otherwise.
SELECT count_if(movie_id IS NULL) AS movie_id,
       count_if(title IS NULL OR trim(title, ' ') = '') AS title,
       count_if(original_title IS NULL OR trim(original_title, ' ') = '') AS original_title,
       count_if(year IS NULL OR (isnan(year) OR lower(CAST(year AS VARCHAR)) LIKE '%nan')) AS year,
       count_if(rating_score IS NULL OR (isnan(rating_score) OR lower(CAST(rating_score AS VARCHAR)) LIKE '%nan')) AS rating_score,
       count_if(rating_count IS NULL) AS rating_count,
       count_if(collect_count IS NULL) AS collect_count,
       count_if(genres IS NULL OR trim(genres, ' ') = '') AS genres,
       count_if(countries IS NULL OR trim(countries, ' ') = '') AS countries,
       count_if(directors IS NULL OR trim(directors, ' ') = '') AS directors,
       count_if(summary IS NULL OR trim(summary, ' ') = '') AS summary
FROM movie_catalog
