-- Calendar days from watching to rating appended.
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", "watched_on", "device", "review_text", "helpful_votes", (rated_at::DATE - watched_on)::INTEGER AS watched_on_rated_at_duration FROM ratings
