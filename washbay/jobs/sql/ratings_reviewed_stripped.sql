-- Reviewed events with reviews stripped to ASCII letters and spaces.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", regexp_replace("review_text", '[^a-zA-Z ]', '', 'g') AS "review_text", "helpful_votes" FROM ratings WHERE review_text IS NOT NULL
