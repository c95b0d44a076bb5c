-- Catalogue columns more than 30% missing.
WITH counts AS (
SELECT 'movie_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_id" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'movie_title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_title" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'num_critic_reviews' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "num_critic_reviews" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'duration' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "duration" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'director_likes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "director_likes" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'actor_1_likes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "actor_1_likes" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'actor_2_likes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "actor_2_likes" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'actor_3_likes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "actor_3_likes" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'gross' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "gross" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'num_voted_users' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "num_voted_users" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'cast_total_likes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "cast_total_likes" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'faces_in_poster' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "faces_in_poster" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'num_user_reviews' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "num_user_reviews" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'budget' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "budget" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'title_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "title_date" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'title_year' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "title_year" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'imdb_score' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ("imdb_score" IS NULL OR isnan("imdb_score"))) AS null_count FROM movies
UNION ALL
SELECT 'aspect_ratio' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ("aspect_ratio" IS NULL OR isnan("aspect_ratio"))) AS null_count FROM movies
UNION ALL
SELECT 'color' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "color" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'is_sequel' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "is_sequel" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'genres' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "genres" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'release_info' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "release_info" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'poster_digest' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "poster_digest" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'premiere_text' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "premiere_text" IS NULL) AS null_count FROM movies
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "loaded_at" IS NULL) AS null_count FROM movies
), ratios AS (
SELECT column_name, row_count, null_count,
       CASE WHEN row_count = 0 THEN NULL ELSE null_count::DOUBLE / row_count END AS null_ratio
FROM counts
)
SELECT column_name, row_count::BIGINT AS row_count, null_count::BIGINT AS null_count, null_ratio,
       round(null_ratio * 100, 2) AS null_pct
FROM ratios WHERE null_ratio > 0.3
