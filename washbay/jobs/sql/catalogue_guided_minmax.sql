-- Every numeric catalogue column but the key min-max scaled, as the scaling advice picks them here.
WITH s AS (SELECT min(("num_critic_reviews")::DOUBLE) AS lo_num_critic_reviews, max(("num_critic_reviews")::DOUBLE) AS hi_num_critic_reviews, min(("duration")::DOUBLE) AS lo_duration, max(("duration")::DOUBLE) AS hi_duration, min(("actor_1_likes")::DOUBLE) AS lo_actor_1_likes, max(("actor_1_likes")::DOUBLE) AS hi_actor_1_likes, min(("actor_2_likes")::DOUBLE) AS lo_actor_2_likes, max(("actor_2_likes")::DOUBLE) AS hi_actor_2_likes, min(("actor_3_likes")::DOUBLE) AS lo_actor_3_likes, max(("actor_3_likes")::DOUBLE) AS hi_actor_3_likes, min(("gross")::DOUBLE) AS lo_gross, max(("gross")::DOUBLE) AS hi_gross, min(("num_voted_users")::DOUBLE) AS lo_num_voted_users, max(("num_voted_users")::DOUBLE) AS hi_num_voted_users, min(("cast_total_likes")::DOUBLE) AS lo_cast_total_likes, max(("cast_total_likes")::DOUBLE) AS hi_cast_total_likes, min(("faces_in_poster")::DOUBLE) AS lo_faces_in_poster, max(("faces_in_poster")::DOUBLE) AS hi_faces_in_poster, min(("num_user_reviews")::DOUBLE) AS lo_num_user_reviews, max(("num_user_reviews")::DOUBLE) AS hi_num_user_reviews, min(("budget")::DOUBLE) AS lo_budget, max(("budget")::DOUBLE) AS hi_budget, min(("title_year")::DOUBLE) AS lo_title_year, max(("title_year")::DOUBLE) AS hi_title_year, min((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS lo_imdb_score, max((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE) AS hi_imdb_score, min((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE) AS lo_aspect_ratio, max((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE) AS hi_aspect_ratio FROM movies)
SELECT "movie_id", "movie_title", "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at",
       CASE WHEN ("num_critic_reviews") IS NULL THEN NULL WHEN s.hi_num_critic_reviews = s.lo_num_critic_reviews THEN 0.5 ELSE (("num_critic_reviews")::DOUBLE - s.lo_num_critic_reviews) / (s.hi_num_critic_reviews - s.lo_num_critic_reviews) END AS normalized_num_critic_reviews,
       CASE WHEN ("duration") IS NULL THEN NULL WHEN s.hi_duration = s.lo_duration THEN 0.5 ELSE (("duration")::DOUBLE - s.lo_duration) / (s.hi_duration - s.lo_duration) END AS normalized_duration,
       CASE WHEN ("actor_1_likes") IS NULL THEN NULL WHEN s.hi_actor_1_likes = s.lo_actor_1_likes THEN 0.5 ELSE (("actor_1_likes")::DOUBLE - s.lo_actor_1_likes) / (s.hi_actor_1_likes - s.lo_actor_1_likes) END AS normalized_actor_1_likes,
       CASE WHEN ("actor_2_likes") IS NULL THEN NULL WHEN s.hi_actor_2_likes = s.lo_actor_2_likes THEN 0.5 ELSE (("actor_2_likes")::DOUBLE - s.lo_actor_2_likes) / (s.hi_actor_2_likes - s.lo_actor_2_likes) END AS normalized_actor_2_likes,
       CASE WHEN ("actor_3_likes") IS NULL THEN NULL WHEN s.hi_actor_3_likes = s.lo_actor_3_likes THEN 0.5 ELSE (("actor_3_likes")::DOUBLE - s.lo_actor_3_likes) / (s.hi_actor_3_likes - s.lo_actor_3_likes) END AS normalized_actor_3_likes,
       CASE WHEN ("gross") IS NULL THEN NULL WHEN s.hi_gross = s.lo_gross THEN 0.5 ELSE (("gross")::DOUBLE - s.lo_gross) / (s.hi_gross - s.lo_gross) END AS normalized_gross,
       CASE WHEN ("num_voted_users") IS NULL THEN NULL WHEN s.hi_num_voted_users = s.lo_num_voted_users THEN 0.5 ELSE (("num_voted_users")::DOUBLE - s.lo_num_voted_users) / (s.hi_num_voted_users - s.lo_num_voted_users) END AS normalized_num_voted_users,
       CASE WHEN ("cast_total_likes") IS NULL THEN NULL WHEN s.hi_cast_total_likes = s.lo_cast_total_likes THEN 0.5 ELSE (("cast_total_likes")::DOUBLE - s.lo_cast_total_likes) / (s.hi_cast_total_likes - s.lo_cast_total_likes) END AS normalized_cast_total_likes,
       CASE WHEN ("faces_in_poster") IS NULL THEN NULL WHEN s.hi_faces_in_poster = s.lo_faces_in_poster THEN 0.5 ELSE (("faces_in_poster")::DOUBLE - s.lo_faces_in_poster) / (s.hi_faces_in_poster - s.lo_faces_in_poster) END AS normalized_faces_in_poster,
       CASE WHEN ("num_user_reviews") IS NULL THEN NULL WHEN s.hi_num_user_reviews = s.lo_num_user_reviews THEN 0.5 ELSE (("num_user_reviews")::DOUBLE - s.lo_num_user_reviews) / (s.hi_num_user_reviews - s.lo_num_user_reviews) END AS normalized_num_user_reviews,
       CASE WHEN ("budget") IS NULL THEN NULL WHEN s.hi_budget = s.lo_budget THEN 0.5 ELSE (("budget")::DOUBLE - s.lo_budget) / (s.hi_budget - s.lo_budget) END AS normalized_budget,
       CASE WHEN ("title_year") IS NULL THEN NULL WHEN s.hi_title_year = s.lo_title_year THEN 0.5 ELSE (("title_year")::DOUBLE - s.lo_title_year) / (s.hi_title_year - s.lo_title_year) END AS normalized_title_year,
       CASE WHEN (CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END) IS NULL THEN NULL WHEN s.hi_imdb_score = s.lo_imdb_score THEN 0.5 ELSE ((CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END)::DOUBLE - s.lo_imdb_score) / (s.hi_imdb_score - s.lo_imdb_score) END AS normalized_imdb_score,
       CASE WHEN (CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END) IS NULL THEN NULL WHEN s.hi_aspect_ratio = s.lo_aspect_ratio THEN 0.5 ELSE ((CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END)::DOUBLE - s.lo_aspect_ratio) / (s.hi_aspect_ratio - s.lo_aspect_ratio) END AS normalized_aspect_ratio
FROM movies, s
