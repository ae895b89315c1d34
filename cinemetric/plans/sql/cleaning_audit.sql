-- Rows before and after catalogue cleaning.
SELECT count(*) AS rows_before,
       count_if(year IS NOT NULL AND NOT (isnan(year) OR lower(CAST(year AS VARCHAR)) LIKE '%nan') AND rating_score IS NOT NULL
                AND NOT (isnan(rating_score) OR lower(CAST(rating_score AS VARCHAR)) LIKE '%nan') AND rating_score BETWEEN 0 AND 10) AS rows_after,
       count(*) - count_if(year IS NOT NULL AND NOT (isnan(year) OR lower(CAST(year AS VARCHAR)) LIKE '%nan') AND rating_score IS NOT NULL
                AND NOT (isnan(rating_score) OR lower(CAST(rating_score AS VARCHAR)) LIKE '%nan') AND rating_score BETWEEN 0 AND 10) AS rows_removed
FROM movie_catalog
