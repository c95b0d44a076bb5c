-- The latest delivered version of each film.
SELECT "movie_id", "movie_title", "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at" FROM movies QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY movie_id) AND row_number() OVER (PARTITION BY movie_id, loaded_at) = 1
