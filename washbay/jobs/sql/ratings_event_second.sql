-- Whole second of the event appended.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes", second(rated_at)::INTEGER AS rated_at_second_extracted FROM ratings
