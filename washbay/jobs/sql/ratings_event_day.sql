-- Day of month of the event appended.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes", day(rated_at)::INTEGER AS rated_at_day_extracted FROM ratings
