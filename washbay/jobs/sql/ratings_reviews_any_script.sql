-- Reviews stripped to letters of any script and spaces.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", regexp_replace(review_text, '[^\pL ]', '', 'g') AS "review_text", "helpful_votes" FROM ratings
