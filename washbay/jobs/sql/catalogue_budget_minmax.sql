-- Budget min-max scaled to -1..1.
WITH s AS (SELECT min(budget::DOUBLE) AS lo, max(budget::DOUBLE) AS hi FROM movies)
SELECT "movie_id", "movie_title", "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at",
       CASE WHEN budget IS NULL THEN NULL WHEN s.hi = s.lo THEN 0.0
            ELSE (budget::DOUBLE - s.lo) / (s.hi - s.lo) * 2.0 - 1.0 END AS normalized_budget
FROM movies, s
