-- Numeric catalogue columns filled with their mode.
SELECT coalesce("movie_id", (SELECT v FROM (SELECT "movie_id" AS v, count(*) AS c FROM movies WHERE NOT ("movie_id" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "movie_id",
       "movie_title",
       coalesce("num_critic_reviews", (SELECT v FROM (SELECT "num_critic_reviews" AS v, count(*) AS c FROM movies WHERE NOT ("num_critic_reviews" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "num_critic_reviews",
       coalesce("duration", (SELECT v FROM (SELECT "duration" AS v, count(*) AS c FROM movies WHERE NOT ("duration" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "duration",
       "director_likes",
       coalesce("actor_1_likes", (SELECT v FROM (SELECT "actor_1_likes" AS v, count(*) AS c FROM movies WHERE NOT ("actor_1_likes" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "actor_1_likes",
       coalesce("actor_2_likes", (SELECT v FROM (SELECT "actor_2_likes" AS v, count(*) AS c FROM movies WHERE NOT ("actor_2_likes" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "actor_2_likes",
       coalesce("actor_3_likes", (SELECT v FROM (SELECT "actor_3_likes" AS v, count(*) AS c FROM movies WHERE NOT ("actor_3_likes" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "actor_3_likes",
       coalesce("gross", (SELECT v FROM (SELECT "gross" AS v, count(*) AS c FROM movies WHERE NOT ("gross" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "gross",
       coalesce("num_voted_users", (SELECT v FROM (SELECT "num_voted_users" AS v, count(*) AS c FROM movies WHERE NOT ("num_voted_users" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "num_voted_users",
       coalesce("cast_total_likes", (SELECT v FROM (SELECT "cast_total_likes" AS v, count(*) AS c FROM movies WHERE NOT ("cast_total_likes" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "cast_total_likes",
       coalesce("faces_in_poster", (SELECT v FROM (SELECT "faces_in_poster" AS v, count(*) AS c FROM movies WHERE NOT ("faces_in_poster" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "faces_in_poster",
       coalesce("num_user_reviews", (SELECT v FROM (SELECT "num_user_reviews" AS v, count(*) AS c FROM movies WHERE NOT ("num_user_reviews" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "num_user_reviews",
       coalesce("budget", (SELECT v FROM (SELECT "budget" AS v, count(*) AS c FROM movies WHERE NOT ("budget" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "budget",
       "title_date",
       coalesce("title_year", (SELECT v FROM (SELECT "title_year" AS v, count(*) AS c FROM movies WHERE NOT ("title_year" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "title_year",
       CASE WHEN ("imdb_score" IS NULL OR isnan("imdb_score")) THEN (SELECT v FROM (SELECT "imdb_score" AS v, count(*) AS c FROM movies WHERE NOT (("imdb_score" IS NULL OR isnan("imdb_score"))) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1) ELSE "imdb_score" END AS "imdb_score",
       CASE WHEN ("aspect_ratio" IS NULL OR isnan("aspect_ratio")) THEN (SELECT v FROM (SELECT "aspect_ratio" AS v, count(*) AS c FROM movies WHERE NOT (("aspect_ratio" IS NULL OR isnan("aspect_ratio"))) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1) ELSE "aspect_ratio" END AS "aspect_ratio",
       "color",
       "is_sequel",
       "genres",
       "release_info",
       "poster_digest",
       "premiere_text",
       "loaded_at"
FROM movies
