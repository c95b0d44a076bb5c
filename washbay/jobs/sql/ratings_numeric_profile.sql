-- The same numeric profile over all rating events.
SELECT 'rating_id' AS column_name, count(("rating_id")::DOUBLE)::BIGINT AS n, avg(("rating_id")::DOUBLE) AS mean, stddev_samp(("rating_id")::DOUBLE) AS stddev, min(("rating_id")::DOUBLE) AS min_value, max(("rating_id")::DOUBLE) AS max_value FROM ratings
UNION ALL
SELECT 'movie_id' AS column_name, count(("movie_id")::DOUBLE)::BIGINT AS n, avg(("movie_id")::DOUBLE) AS mean, stddev_samp(("movie_id")::DOUBLE) AS stddev, min(("movie_id")::DOUBLE) AS min_value, max(("movie_id")::DOUBLE) AS max_value FROM ratings
UNION ALL
SELECT 'user_id' AS column_name, count(("user_id")::DOUBLE)::BIGINT AS n, avg(("user_id")::DOUBLE) AS mean, stddev_samp(("user_id")::DOUBLE) AS stddev, min(("user_id")::DOUBLE) AS min_value, max(("user_id")::DOUBLE) AS max_value FROM ratings
UNION ALL
SELECT 'rating' AS column_name, count((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE)::BIGINT AS n, avg((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS mean, stddev_samp((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS stddev, min((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS min_value, max((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS max_value FROM ratings
UNION ALL
SELECT 'helpful_votes' AS column_name, count(("helpful_votes")::DOUBLE)::BIGINT AS n, avg(("helpful_votes")::DOUBLE) AS mean, stddev_samp(("helpful_votes")::DOUBLE) AS stddev, min(("helpful_votes")::DOUBLE) AS min_value, max(("helpful_votes")::DOUBLE) AS max_value FROM ratings
