-- Later events' ratings scaled with min and max fitted on events rated before 2023.
WITH s AS (SELECT min(r) AS lo, max(r) AS hi FROM (SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS r FROM ratings WHERE rated_at < TIMESTAMP '2023-01-01 00:00:00'))
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes",
       CASE WHEN rating IS NULL OR isnan(rating) THEN NULL WHEN s.hi = s.lo THEN 0.5
            ELSE (rating - s.lo) / (s.hi - s.lo) END AS normalized_rating
FROM ratings, s WHERE rated_at >= TIMESTAMP '2023-01-01 00:00:00'
