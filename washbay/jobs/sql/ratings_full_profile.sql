-- Type, gaps, exact distinct count, numeric spread and text quality per rating column.
SELECT 'rating_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "rating_id" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "rating_id" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "rating_id")::BIGINT AS distinct_count, avg(("rating_id")::DOUBLE) AS mean, stddev_samp(("rating_id")::DOUBLE) AS stddev, min(("rating_id")::DOUBLE) AS min_value, max(("rating_id")::DOUBLE) AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'movie_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "movie_id" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "movie_id" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "movie_id")::BIGINT AS distinct_count, avg(("movie_id")::DOUBLE) AS mean, stddev_samp(("movie_id")::DOUBLE) AS stddev, min(("movie_id")::DOUBLE) AS min_value, max(("movie_id")::DOUBLE) AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'user_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "user_id" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "user_id" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "user_id")::BIGINT AS distinct_count, avg(("user_id")::DOUBLE) AS mean, stddev_samp(("user_id")::DOUBLE) AS stddev, min(("user_id")::DOUBLE) AS min_value, max(("user_id")::DOUBLE) AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'rating' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE ("rating" IS NULL OR isnan("rating")))::BIGINT AS null_count, (count(*) FILTER (WHERE ("rating" IS NULL OR isnan("rating"))))::DOUBLE / count(*) AS null_ratio, count(DISTINCT CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::BIGINT AS distinct_count, avg((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS mean, stddev_samp((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS stddev, min((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS min_value, max((CASE WHEN isnan("rating") THEN NULL ELSE "rating" END)::DOUBLE) AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'rated_at' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "rated_at" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "rated_at" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "rated_at")::BIGINT AS distinct_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'received_at' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "received_at" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "received_at" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "received_at")::BIGINT AS distinct_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'watched_on' AS column_name, 'date' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "watched_on" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "watched_on" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "watched_on")::BIGINT AS distinct_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'device' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "device" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "device" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "device")::BIGINT AS distinct_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, count(*) FILTER (WHERE regexp_matches("device", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("device", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'review_text' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "review_text" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "review_text" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "review_text")::BIGINT AS distinct_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, count(*) FILTER (WHERE regexp_matches("review_text", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("review_text", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'helpful_votes' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "helpful_votes" IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE "helpful_votes" IS NULL))::DOUBLE / count(*) AS null_ratio, count(DISTINCT "helpful_votes")::BIGINT AS distinct_count, avg(("helpful_votes")::DOUBLE) AS mean, stddev_samp(("helpful_votes")::DOUBLE) AS stddev, min(("helpful_votes")::DOUBLE) AS min_value, max(("helpful_votes")::DOUBLE) AS max_value, NULL::BIGINT AS non_alpha_count, NULL::BIGINT AS with_letter_count FROM ratings
