SELECT
  movie_id,
  arg_max(movie_title, loaded_at) AS movie_title,
  arg_max(num_critic_reviews, loaded_at) AS num_critic_reviews,
  arg_max(duration, loaded_at) AS duration,
  arg_max(director_likes, loaded_at) AS director_likes,
  arg_max(actor_1_likes, loaded_at) AS actor_1_likes,
  arg_max(actor_2_likes, loaded_at) AS actor_2_likes,
  arg_max(actor_3_likes, loaded_at) AS actor_3_likes,
  arg_max(gross, loaded_at) AS gross,
  arg_max(num_voted_users, loaded_at) AS num_voted_users,
  arg_max(cast_total_likes, loaded_at) AS cast_total_likes,
  arg_max(faces_in_poster, loaded_at) AS faces_in_poster,
  arg_max(num_user_reviews, loaded_at) AS num_user_reviews,
  arg_max(budget, loaded_at) AS budget,
  arg_max(title_date, loaded_at) AS title_date,
  arg_max(title_year, loaded_at) AS title_year,
  arg_max(imdb_score, loaded_at) FILTER (NOT isnan(imdb_score)) AS imdb_score,
  arg_max(aspect_ratio, loaded_at) FILTER (NOT isnan(aspect_ratio)) AS aspect_ratio,
  arg_max(color, loaded_at) AS color,
  arg_max(is_sequel, loaded_at) AS is_sequel,
  arg_max(genres, loaded_at) AS genres,
  arg_max(release_info, loaded_at) AS release_info,
  arg_max(poster_digest, loaded_at) AS poster_digest,
  arg_max(premiere_text, loaded_at) AS premiere_text,
  max(loaded_at) AS loaded_at
FROM movies GROUP BY movie_id
