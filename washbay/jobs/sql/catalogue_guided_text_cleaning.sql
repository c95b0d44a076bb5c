-- The text advice here picks titles (both: drop NULL rows, strip) and colours (drop NULL rows).
SELECT "movie_id", regexp_replace(movie_title, '[^a-zA-Z ]', '', 'g') AS movie_title, "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at" FROM movies WHERE movie_title IS NOT NULL AND color IS NOT NULL
