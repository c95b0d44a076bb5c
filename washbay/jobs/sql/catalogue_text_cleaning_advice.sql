-- Text columns to clean: real text (half the present values hold a letter) with NULLs, non-letters or both.
WITH p AS (
SELECT 'movie_title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_title" IS NULL) AS null_count,
       count(*) FILTER (WHERE regexp_matches("movie_title", '[^a-zA-Z ]')) AS non_alpha_count,
       count(*) FILTER (WHERE regexp_matches("movie_title", '[a-zA-Z]')) AS with_letter_count FROM movies
UNION ALL
SELECT 'director_likes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "director_likes" IS NULL) AS null_count,
       count(*) FILTER (WHERE regexp_matches("director_likes", '[^a-zA-Z ]')) AS non_alpha_count,
       count(*) FILTER (WHERE regexp_matches("director_likes", '[a-zA-Z]')) AS with_letter_count FROM movies
UNION ALL
SELECT 'color' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "color" IS NULL) AS null_count,
       count(*) FILTER (WHERE regexp_matches("color", '[^a-zA-Z ]')) AS non_alpha_count,
       count(*) FILTER (WHERE regexp_matches("color", '[a-zA-Z]')) AS with_letter_count FROM movies
UNION ALL
SELECT 'premiere_text' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "premiere_text" IS NULL) AS null_count,
       count(*) FILTER (WHERE regexp_matches("premiere_text", '[^a-zA-Z ]')) AS non_alpha_count,
       count(*) FILTER (WHERE regexp_matches("premiere_text", '[a-zA-Z]')) AS with_letter_count FROM movies
), a AS (
  SELECT *, row_count - null_count AS present,
         CASE WHEN null_count > 0 AND non_alpha_count > 0 THEN 'both'
              WHEN null_count > 0 THEN 'drop_nulls'
              WHEN non_alpha_count > 0 THEN 'strip' END AS action
  FROM p
)
SELECT column_name, action,
       printf('%d of %d present values hold a letter; %d are NULL and %d hold other characters',
              with_letter_count, present, null_count, non_alpha_count) AS explanation
FROM a
WHERE present > 0 AND with_letter_count >= present * 0.5 AND action IS NOT NULL
