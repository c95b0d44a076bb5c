-- Candidate drop thresholds (each distinct missing ratio, and 0.8) with what each would drop and leave to fill.
WITH cols AS (
SELECT 'movie_id' AS name, (count(*) FILTER (WHERE "movie_id" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "movie_id" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'movie_title' AS name, (count(*) FILTER (WHERE "movie_title" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "movie_title" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'num_critic_reviews' AS name, (count(*) FILTER (WHERE "num_critic_reviews" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "num_critic_reviews" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'duration' AS name, (count(*) FILTER (WHERE "duration" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "duration" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'director_likes' AS name, (count(*) FILTER (WHERE "director_likes" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "director_likes" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'actor_1_likes' AS name, (count(*) FILTER (WHERE "actor_1_likes" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "actor_1_likes" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'actor_2_likes' AS name, (count(*) FILTER (WHERE "actor_2_likes" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "actor_2_likes" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'actor_3_likes' AS name, (count(*) FILTER (WHERE "actor_3_likes" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "actor_3_likes" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'gross' AS name, (count(*) FILTER (WHERE "gross" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "gross" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'num_voted_users' AS name, (count(*) FILTER (WHERE "num_voted_users" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "num_voted_users" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'cast_total_likes' AS name, (count(*) FILTER (WHERE "cast_total_likes" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "cast_total_likes" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'faces_in_poster' AS name, (count(*) FILTER (WHERE "faces_in_poster" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "faces_in_poster" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'num_user_reviews' AS name, (count(*) FILTER (WHERE "num_user_reviews" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "num_user_reviews" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'budget' AS name, (count(*) FILTER (WHERE "budget" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "budget" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'title_date' AS name, (count(*) FILTER (WHERE "title_date" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "title_date" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'title_year' AS name, (count(*) FILTER (WHERE "title_year" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "title_year" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'imdb_score' AS name, (count(*) FILTER (WHERE ("imdb_score" IS NULL OR isnan("imdb_score"))))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE ("imdb_score" IS NULL OR isnan("imdb_score")))::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'aspect_ratio' AS name, (count(*) FILTER (WHERE ("aspect_ratio" IS NULL OR isnan("aspect_ratio"))))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE ("aspect_ratio" IS NULL OR isnan("aspect_ratio")))::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'color' AS name, (count(*) FILTER (WHERE "color" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "color" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'is_sequel' AS name, (count(*) FILTER (WHERE "is_sequel" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "is_sequel" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'genres' AS name, (count(*) FILTER (WHERE "genres" IS NULL))::DOUBLE / count(*) AS ratio, 0::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'release_info' AS name, (count(*) FILTER (WHERE "release_info" IS NULL))::DOUBLE / count(*) AS ratio, 0::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'poster_digest' AS name, (count(*) FILTER (WHERE "poster_digest" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "poster_digest" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'premiere_text' AS name, (count(*) FILTER (WHERE "premiere_text" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "premiere_text" IS NULL)::BIGINT AS fillable FROM movies
UNION ALL
SELECT 'loaded_at' AS name, (count(*) FILTER (WHERE "loaded_at" IS NULL))::DOUBLE / count(*) AS ratio, count(*) FILTER (WHERE "loaded_at" IS NULL)::BIGINT AS fillable FROM movies
), candidates AS (SELECT DISTINCT ratio AS threshold FROM cols UNION SELECT 0.8),
per AS (
  SELECT c.threshold,
         count(*) FILTER (WHERE x.ratio > c.threshold)::BIGINT AS n_dropped,
         coalesce(string_agg(x.name, ',' ORDER BY x.name) FILTER (WHERE x.ratio > c.threshold), '') AS dropped_columns,
         coalesce(sum(x.fillable) FILTER (WHERE x.ratio <= c.threshold), 0)::BIGINT AS cells_to_fill
  FROM candidates c, cols x GROUP BY c.threshold
)
SELECT threshold, n_dropped, dropped_columns, cells_to_fill,
       'dropping columns over ' || threshold::VARCHAR || ' missing removes ' || n_dropped::VARCHAR ||
       ' column(s) and leaves ' || cells_to_fill::VARCHAR || ' missing cell(s) to fill' AS explanation
FROM per
