-- Missing values per rating column, as the running stream profile ends.
WITH counts AS (
SELECT 'rating_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "rating_id" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'movie_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "movie_id" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'rating' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ("rating" IS NULL OR isnan("rating"))) AS null_count FROM ratings
UNION ALL
SELECT 'rated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "rated_at" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'received_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "received_at" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'watched_on' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "watched_on" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'device' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "device" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'review_text' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "review_text" IS NULL) AS null_count FROM ratings
UNION ALL
SELECT 'helpful_votes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "helpful_votes" IS NULL) AS null_count FROM ratings
), ratios AS (
SELECT column_name, row_count, null_count,
       CASE WHEN row_count = 0 THEN NULL ELSE null_count::DOUBLE / row_count END AS null_ratio
FROM counts
)
SELECT column_name, row_count::BIGINT AS row_count, null_count::BIGINT AS null_count, null_ratio,
       round(null_ratio * 100, 2) AS null_pct
FROM ratios
