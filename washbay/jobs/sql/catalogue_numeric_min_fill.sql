-- Numeric catalogue columns filled with their minimum.
SELECT coalesce("movie_id", (SELECT min("movie_id") FROM movies)) AS "movie_id",
       "movie_title",
       coalesce("num_critic_reviews", (SELECT min("num_critic_reviews") FROM movies)) AS "num_critic_reviews",
       coalesce("duration", (SELECT min("duration") FROM movies)) AS "duration",
       "director_likes",
       coalesce("actor_1_likes", (SELECT min("actor_1_likes") FROM movies)) AS "actor_1_likes",
       coalesce("actor_2_likes", (SELECT min("actor_2_likes") FROM movies)) AS "actor_2_likes",
       coalesce("actor_3_likes", (SELECT min("actor_3_likes") FROM movies)) AS "actor_3_likes",
       coalesce("gross", (SELECT min("gross") FROM movies)) AS "gross",
       coalesce("num_voted_users", (SELECT min("num_voted_users") FROM movies)) AS "num_voted_users",
       coalesce("cast_total_likes", (SELECT min("cast_total_likes") FROM movies)) AS "cast_total_likes",
       coalesce("faces_in_poster", (SELECT min("faces_in_poster") FROM movies)) AS "faces_in_poster",
       coalesce("num_user_reviews", (SELECT min("num_user_reviews") FROM movies)) AS "num_user_reviews",
       coalesce("budget", (SELECT min("budget") FROM movies)) AS "budget",
       "title_date",
       coalesce("title_year", (SELECT min("title_year") FROM movies)) AS "title_year",
       CASE WHEN ("imdb_score" IS NULL OR isnan("imdb_score")) THEN (SELECT min(CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END) FROM movies) ELSE "imdb_score" END AS "imdb_score",
       CASE WHEN ("aspect_ratio" IS NULL OR isnan("aspect_ratio")) THEN (SELECT min(CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END) FROM movies) ELSE "aspect_ratio" END AS "aspect_ratio",
       "color",
       "is_sequel",
       "genres",
       "release_info",
       "poster_digest",
       "premiere_text",
       "loaded_at"
FROM movies
