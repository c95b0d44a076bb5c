-- Mode imputation (no column over 80% missing), release year, stripped titles, min-max score.
WITH filled AS (
SELECT coalesce("movie_id", (SELECT v FROM (SELECT "movie_id" AS v, count(*) AS c FROM movies WHERE NOT ("movie_id" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "movie_id",
       coalesce("movie_title", (SELECT v FROM (SELECT "movie_title" AS v, count(*) AS c FROM movies WHERE NOT ("movie_title" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "movie_title",
       coalesce("num_critic_reviews", (SELECT v FROM (SELECT "num_critic_reviews" AS v, count(*) AS c FROM movies WHERE NOT ("num_critic_reviews" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "num_critic_reviews",
       coalesce("duration", (SELECT v FROM (SELECT "duration" AS v, count(*) AS c FROM movies WHERE NOT ("duration" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "duration",
       coalesce("director_likes", (SELECT v FROM (SELECT "director_likes" AS v, count(*) AS c FROM movies WHERE NOT ("director_likes" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "director_likes",
       coalesce("actor_1_likes", (SELECT v FROM (SELECT "actor_1_likes" AS v, count(*) AS c FROM movies WHERE NOT ("actor_1_likes" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "actor_1_likes",
       coalesce("actor_2_likes", (SELECT v FROM (SELECT "actor_2_likes" AS v, count(*) AS c FROM movies WHERE NOT ("actor_2_likes" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "actor_2_likes",
       coalesce("actor_3_likes", (SELECT v FROM (SELECT "actor_3_likes" AS v, count(*) AS c FROM movies WHERE NOT ("actor_3_likes" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "actor_3_likes",
       coalesce("gross", (SELECT v FROM (SELECT "gross" AS v, count(*) AS c FROM movies WHERE NOT ("gross" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "gross",
       coalesce("num_voted_users", (SELECT v FROM (SELECT "num_voted_users" AS v, count(*) AS c FROM movies WHERE NOT ("num_voted_users" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "num_voted_users",
       coalesce("cast_total_likes", (SELECT v FROM (SELECT "cast_total_likes" AS v, count(*) AS c FROM movies WHERE NOT ("cast_total_likes" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "cast_total_likes",
       coalesce("faces_in_poster", (SELECT v FROM (SELECT "faces_in_poster" AS v, count(*) AS c FROM movies WHERE NOT ("faces_in_poster" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "faces_in_poster",
       coalesce("num_user_reviews", (SELECT v FROM (SELECT "num_user_reviews" AS v, count(*) AS c FROM movies WHERE NOT ("num_user_reviews" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "num_user_reviews",
       coalesce("budget", (SELECT v FROM (SELECT "budget" AS v, count(*) AS c FROM movies WHERE NOT ("budget" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "budget",
       coalesce("title_date", (SELECT v FROM (SELECT "title_date" AS v, count(*) AS c FROM movies WHERE NOT ("title_date" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "title_date",
       coalesce("title_year", (SELECT v FROM (SELECT "title_year" AS v, count(*) AS c FROM movies WHERE NOT ("title_year" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "title_year",
       CASE WHEN ("imdb_score" IS NULL OR isnan("imdb_score")) THEN (SELECT v FROM (SELECT "imdb_score" AS v, count(*) AS c FROM movies WHERE NOT (("imdb_score" IS NULL OR isnan("imdb_score"))) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1) ELSE "imdb_score" END AS "imdb_score",
       CASE WHEN ("aspect_ratio" IS NULL OR isnan("aspect_ratio")) THEN (SELECT v FROM (SELECT "aspect_ratio" AS v, count(*) AS c FROM movies WHERE NOT (("aspect_ratio" IS NULL OR isnan("aspect_ratio"))) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1) ELSE "aspect_ratio" END AS "aspect_ratio",
       coalesce("color", (SELECT v FROM (SELECT "color" AS v, count(*) AS c FROM movies WHERE NOT ("color" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "color",
       coalesce("is_sequel", (SELECT v FROM (SELECT "is_sequel" AS v, count(*) AS c FROM movies WHERE NOT ("is_sequel" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "is_sequel",
       "genres",
       "release_info",
       coalesce("poster_digest", (SELECT v FROM (SELECT "poster_digest" AS v, count(*) AS c FROM movies WHERE NOT ("poster_digest" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "poster_digest",
       coalesce("premiere_text", (SELECT v FROM (SELECT "premiere_text" AS v, count(*) AS c FROM movies WHERE NOT ("premiere_text" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "premiere_text",
       coalesce("loaded_at", (SELECT v FROM (SELECT "loaded_at" AS v, count(*) AS c FROM movies WHERE NOT ("loaded_at" IS NULL) GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "loaded_at"
FROM movies
), s AS (SELECT min(imdb_score) AS lo, max(imdb_score) AS hi FROM filled)
SELECT "movie_id", regexp_replace(movie_title, '[^a-zA-Z ]', '', 'g') AS movie_title, "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at",
       year(title_date)::INTEGER AS title_date_year_extracted,
       CASE WHEN imdb_score IS NULL THEN NULL WHEN s.hi = s.lo THEN 0.5 ELSE (imdb_score - s.lo) / (s.hi - s.lo) END AS normalized_imdb_score
FROM filled, s
