-- No catalogue column is over 80% missing; numeric columns filled by minimum, the others by mode.
SELECT coalesce("movie_id", (SELECT min("movie_id") FROM movies)) AS "movie_id",
       coalesce("movie_title", (SELECT v FROM (SELECT "movie_title" AS v, count(*) AS c FROM movies WHERE NOT ("movie_title" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "movie_title",
       coalesce("num_critic_reviews", (SELECT min("num_critic_reviews") FROM movies)) AS "num_critic_reviews",
       coalesce("duration", (SELECT min("duration") FROM movies)) AS "duration",
       coalesce("director_likes", (SELECT v FROM (SELECT "director_likes" AS v, count(*) AS c FROM movies WHERE NOT ("director_likes" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "director_likes",
       coalesce("actor_1_likes", (SELECT min("actor_1_likes") FROM movies)) AS "actor_1_likes",
       coalesce("actor_2_likes", (SELECT min("actor_2_likes") FROM movies)) AS "actor_2_likes",
       coalesce("actor_3_likes", (SELECT min("actor_3_likes") FROM movies)) AS "actor_3_likes",
       coalesce("gross", (SELECT min("gross") FROM movies)) AS "gross",
       coalesce("num_voted_users", (SELECT min("num_voted_users") FROM movies)) AS "num_voted_users",
       coalesce("cast_total_likes", (SELECT min("cast_total_likes") FROM movies)) AS "cast_total_likes",
       coalesce("faces_in_poster", (SELECT min("faces_in_poster") FROM movies)) AS "faces_in_poster",
       coalesce("num_user_reviews", (SELECT min("num_user_reviews") FROM movies)) AS "num_user_reviews",
       coalesce("budget", (SELECT min("budget") FROM movies)) AS "budget",
       coalesce("title_date", (SELECT v FROM (SELECT "title_date" AS v, count(*) AS c FROM movies WHERE NOT ("title_date" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "title_date",
       coalesce("title_year", (SELECT min("title_year") FROM movies)) AS "title_year",
       CASE WHEN ("imdb_score" IS NULL OR isnan("imdb_score")) THEN (SELECT min(CASE WHEN isnan("imdb_score") THEN NULL ELSE "imdb_score" END) FROM movies) ELSE "imdb_score" END AS "imdb_score",
       CASE WHEN ("aspect_ratio" IS NULL OR isnan("aspect_ratio")) THEN (SELECT min(CASE WHEN isnan("aspect_ratio") THEN NULL ELSE "aspect_ratio" END) FROM movies) ELSE "aspect_ratio" END AS "aspect_ratio",
       coalesce("color", (SELECT v FROM (SELECT "color" AS v, count(*) AS c FROM movies WHERE NOT ("color" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "color",
       coalesce("is_sequel", (SELECT v FROM (SELECT "is_sequel" AS v, count(*) AS c FROM movies WHERE NOT ("is_sequel" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "is_sequel",
       "genres",
       "release_info",
       coalesce("poster_digest", (SELECT v FROM (SELECT "poster_digest" AS v, count(*) AS c FROM movies WHERE NOT ("poster_digest" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "poster_digest",
       coalesce("premiere_text", (SELECT v FROM (SELECT "premiere_text" AS v, count(*) AS c FROM movies WHERE NOT ("premiere_text" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "premiere_text",
       coalesce("loaded_at", (SELECT v FROM (SELECT "loaded_at" AS v, count(*) AS c FROM movies WHERE NOT ("loaded_at" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "loaded_at"
FROM movies
