-- NULLs, values with a non-letter and values with a letter per catalogue text column.
SELECT 'movie_title' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "movie_title" IS NULL)::BIGINT AS null_count, count(*) FILTER (WHERE regexp_matches("movie_title", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("movie_title", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM movies
UNION ALL
SELECT 'director_likes' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "director_likes" IS NULL)::BIGINT AS null_count, count(*) FILTER (WHERE regexp_matches("director_likes", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("director_likes", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM movies
UNION ALL
SELECT 'color' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "color" IS NULL)::BIGINT AS null_count, count(*) FILTER (WHERE regexp_matches("color", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("color", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM movies
UNION ALL
SELECT 'premiere_text' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "premiere_text" IS NULL)::BIGINT AS null_count, count(*) FILTER (WHERE regexp_matches("premiere_text", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("premiere_text", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM movies
