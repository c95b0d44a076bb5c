-- Month of the watch date appended.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes", month(watched_on)::INTEGER AS watched_on_month_extracted FROM ratings
