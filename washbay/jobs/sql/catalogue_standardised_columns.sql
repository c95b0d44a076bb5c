-- Duration, gross and score standardised, each over its own present values.
WITH s AS (SELECT avg(("duration")::DOUBLE) AS m_duration, stddev_samp(("duration")::DOUBLE) AS s_duration, avg(("gross")::DOUBLE) AS m_gross, stddev_samp(("gross")::DOUBLE) AS s_gross, avg((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS m_imdb_score, stddev_samp((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS s_imdb_score FROM movies)
SELECT "movie_id", "movie_title", "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at",
       CASE WHEN ("duration")::DOUBLE IS NULL THEN NULL WHEN s.s_duration IS NULL OR s.s_duration = 0 THEN 0.0 ELSE (("duration")::DOUBLE - s.m_duration) / s.s_duration END AS normalized_duration,
       CASE WHEN ("gross")::DOUBLE IS NULL THEN NULL WHEN s.s_gross IS NULL OR s.s_gross = 0 THEN 0.0 ELSE (("gross")::DOUBLE - s.m_gross) / s.s_gross END AS normalized_gross,
       CASE WHEN (CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE IS NULL THEN NULL WHEN s.s_imdb_score IS NULL OR s.s_imdb_score = 0 THEN 0.0 ELSE ((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE - s.m_imdb_score) / s.s_imdb_score END AS normalized_imdb_score
FROM movies, s
