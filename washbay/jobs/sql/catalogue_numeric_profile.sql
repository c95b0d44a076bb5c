-- Present count, mean, sample deviation, min and max per numeric catalogue column.
SELECT 'movie_id' AS column_name, count(("movie_id")::DOUBLE)::BIGINT AS n, avg(("movie_id")::DOUBLE) AS mean, stddev_samp(("movie_id")::DOUBLE) AS stddev, min(("movie_id")::DOUBLE) AS min_value, max(("movie_id")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'num_critic_reviews' AS column_name, count(("num_critic_reviews")::DOUBLE)::BIGINT AS n, avg(("num_critic_reviews")::DOUBLE) AS mean, stddev_samp(("num_critic_reviews")::DOUBLE) AS stddev, min(("num_critic_reviews")::DOUBLE) AS min_value, max(("num_critic_reviews")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'duration' AS column_name, count(("duration")::DOUBLE)::BIGINT AS n, avg(("duration")::DOUBLE) AS mean, stddev_samp(("duration")::DOUBLE) AS stddev, min(("duration")::DOUBLE) AS min_value, max(("duration")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'actor_1_likes' AS column_name, count(("actor_1_likes")::DOUBLE)::BIGINT AS n, avg(("actor_1_likes")::DOUBLE) AS mean, stddev_samp(("actor_1_likes")::DOUBLE) AS stddev, min(("actor_1_likes")::DOUBLE) AS min_value, max(("actor_1_likes")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'actor_2_likes' AS column_name, count(("actor_2_likes")::DOUBLE)::BIGINT AS n, avg(("actor_2_likes")::DOUBLE) AS mean, stddev_samp(("actor_2_likes")::DOUBLE) AS stddev, min(("actor_2_likes")::DOUBLE) AS min_value, max(("actor_2_likes")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'actor_3_likes' AS column_name, count(("actor_3_likes")::DOUBLE)::BIGINT AS n, avg(("actor_3_likes")::DOUBLE) AS mean, stddev_samp(("actor_3_likes")::DOUBLE) AS stddev, min(("actor_3_likes")::DOUBLE) AS min_value, max(("actor_3_likes")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'gross' AS column_name, count(("gross")::DOUBLE)::BIGINT AS n, avg(("gross")::DOUBLE) AS mean, stddev_samp(("gross")::DOUBLE) AS stddev, min(("gross")::DOUBLE) AS min_value, max(("gross")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'num_voted_users' AS column_name, count(("num_voted_users")::DOUBLE)::BIGINT AS n, avg(("num_voted_users")::DOUBLE) AS mean, stddev_samp(("num_voted_users")::DOUBLE) AS stddev, min(("num_voted_users")::DOUBLE) AS min_value, max(("num_voted_users")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'cast_total_likes' AS column_name, count(("cast_total_likes")::DOUBLE)::BIGINT AS n, avg(("cast_total_likes")::DOUBLE) AS mean, stddev_samp(("cast_total_likes")::DOUBLE) AS stddev, min(("cast_total_likes")::DOUBLE) AS min_value, max(("cast_total_likes")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'faces_in_poster' AS column_name, count(("faces_in_poster")::DOUBLE)::BIGINT AS n, avg(("faces_in_poster")::DOUBLE) AS mean, stddev_samp(("faces_in_poster")::DOUBLE) AS stddev, min(("faces_in_poster")::DOUBLE) AS min_value, max(("faces_in_poster")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'num_user_reviews' AS column_name, count(("num_user_reviews")::DOUBLE)::BIGINT AS n, avg(("num_user_reviews")::DOUBLE) AS mean, stddev_samp(("num_user_reviews")::DOUBLE) AS stddev, min(("num_user_reviews")::DOUBLE) AS min_value, max(("num_user_reviews")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'budget' AS column_name, count(("budget")::DOUBLE)::BIGINT AS n, avg(("budget")::DOUBLE) AS mean, stddev_samp(("budget")::DOUBLE) AS stddev, min(("budget")::DOUBLE) AS min_value, max(("budget")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'title_year' AS column_name, count(("title_year")::DOUBLE)::BIGINT AS n, avg(("title_year")::DOUBLE) AS mean, stddev_samp(("title_year")::DOUBLE) AS stddev, min(("title_year")::DOUBLE) AS min_value, max(("title_year")::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'imdb_score' AS column_name, count((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE)::BIGINT AS n, avg((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS mean, stddev_samp((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS stddev, min((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS min_value, max((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS max_value FROM movies
UNION ALL
SELECT 'aspect_ratio' AS column_name, count((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE)::BIGINT AS n, avg((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE) AS mean, stddev_samp((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE) AS stddev, min((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE) AS min_value, max((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE) AS max_value FROM movies
