-- Month of each rating time column appended.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes", month(rated_at)::INTEGER AS rated_at_month_extracted, month(received_at)::INTEGER AS received_at_month_extracted, month(watched_on)::INTEGER AS watched_on_month_extracted FROM ratings
