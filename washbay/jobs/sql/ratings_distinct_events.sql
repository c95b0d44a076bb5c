-- One row per rating event.
SELECT DISTINCT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes" FROM ratings
