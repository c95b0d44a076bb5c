-- Missing values per rating column and calendar month of the event time.
SELECT month_start, column_name, row_count, null_count, null_count::DOUBLE / row_count AS null_ratio FROM (
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'rating_id' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "rating_id" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'movie_id' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "movie_id" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'user_id' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "user_id" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'rating' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE ("rating" IS NULL OR isnan("rating")))::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'rated_at' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "rated_at" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'received_at' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "received_at" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'watched_on' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "watched_on" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'device' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "device" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'review_text' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "review_text" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
UNION ALL
SELECT date_trunc('month', rated_at)::DATE AS month_start, 'helpful_votes' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "helpful_votes" IS NULL)::BIGINT AS null_count FROM ratings GROUP BY 1
)
