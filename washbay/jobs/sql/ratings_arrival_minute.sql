-- Minute of the arrival appended.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes", minute(received_at)::INTEGER AS received_at_minute_extracted FROM ratings
