-- Position, missing ratio and whether each catalogue column is kept at a 0.3 threshold.
SELECT column_name, position, null_ratio, NOT coalesce(null_ratio > 0.3, false) AS kept FROM (
SELECT 'movie_id' AS column_name, 1 AS position, (count(*) FILTER (WHERE "movie_id" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'movie_title' AS column_name, 2 AS position, (count(*) FILTER (WHERE "movie_title" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'num_critic_reviews' AS column_name, 3 AS position, (count(*) FILTER (WHERE "num_critic_reviews" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'duration' AS column_name, 4 AS position, (count(*) FILTER (WHERE "duration" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'director_likes' AS column_name, 5 AS position, (count(*) FILTER (WHERE "director_likes" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'actor_1_likes' AS column_name, 6 AS position, (count(*) FILTER (WHERE "actor_1_likes" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'actor_2_likes' AS column_name, 7 AS position, (count(*) FILTER (WHERE "actor_2_likes" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'actor_3_likes' AS column_name, 8 AS position, (count(*) FILTER (WHERE "actor_3_likes" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'gross' AS column_name, 9 AS position, (count(*) FILTER (WHERE "gross" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'num_voted_users' AS column_name, 10 AS position, (count(*) FILTER (WHERE "num_voted_users" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'cast_total_likes' AS column_name, 11 AS position, (count(*) FILTER (WHERE "cast_total_likes" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'faces_in_poster' AS column_name, 12 AS position, (count(*) FILTER (WHERE "faces_in_poster" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'num_user_reviews' AS column_name, 13 AS position, (count(*) FILTER (WHERE "num_user_reviews" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'budget' AS column_name, 14 AS position, (count(*) FILTER (WHERE "budget" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'title_date' AS column_name, 15 AS position, (count(*) FILTER (WHERE "title_date" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'title_year' AS column_name, 16 AS position, (count(*) FILTER (WHERE "title_year" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'imdb_score' AS column_name, 17 AS position, (count(*) FILTER (WHERE ("imdb_score" IS NULL OR isnan("imdb_score"))))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'aspect_ratio' AS column_name, 18 AS position, (count(*) FILTER (WHERE ("aspect_ratio" IS NULL OR isnan("aspect_ratio"))))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'color' AS column_name, 19 AS position, (count(*) FILTER (WHERE "color" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'is_sequel' AS column_name, 20 AS position, (count(*) FILTER (WHERE "is_sequel" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'genres' AS column_name, 21 AS position, (count(*) FILTER (WHERE "genres" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'release_info' AS column_name, 22 AS position, (count(*) FILTER (WHERE "release_info" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'poster_digest' AS column_name, 23 AS position, (count(*) FILTER (WHERE "poster_digest" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'premiere_text' AS column_name, 24 AS position, (count(*) FILTER (WHERE "premiere_text" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
UNION ALL
SELECT 'loaded_at' AS column_name, 25 AS position, (count(*) FILTER (WHERE "loaded_at" IS NULL))::DOUBLE / count(*) AS null_ratio FROM movies
)
