-- Ratings standardised by mean and sample deviation over present values.
WITH s AS (SELECT avg(r) AS m, stddev_samp(r) AS sd FROM (SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS r FROM ratings))
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes",
       CASE WHEN rating IS NULL OR isnan(rating) THEN NULL WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0
            ELSE (rating - s.m) / s.sd END AS normalized_rating
FROM ratings, s
