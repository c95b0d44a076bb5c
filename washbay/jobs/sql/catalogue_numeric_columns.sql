-- The catalogue's numeric columns.
SELECT "movie_id", "num_critic_reviews", "duration", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_year", "imdb_score", "aspect_ratio" FROM movies
