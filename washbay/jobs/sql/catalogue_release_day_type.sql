-- Weekend (ISO Saturday, Sunday) or weekday of the release date appended.
SELECT "movie_id", "movie_title", "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at", CASE WHEN title_date IS NULL THEN NULL WHEN isodow(title_date) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS title_date_weekday_extracted FROM movies
