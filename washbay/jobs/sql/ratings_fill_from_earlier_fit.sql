-- Later events filled with modes fitted on events rated before 2023.
SELECT coalesce("rating_id", (SELECT v FROM (SELECT "rating_id" AS v, count(*) AS c FROM ratings WHERE NOT ("rating_id" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "rating_id",
       coalesce("movie_id", (SELECT v FROM (SELECT "movie_id" AS v, count(*) AS c FROM ratings WHERE NOT ("movie_id" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "movie_id",
       coalesce("user_id", (SELECT v FROM (SELECT "user_id" AS v, count(*) AS c FROM ratings WHERE NOT ("user_id" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "user_id",
       CASE WHEN ("rating" IS NULL OR isnan("rating")) THEN (SELECT v FROM (SELECT "rating" AS v, count(*) AS c FROM ratings WHERE NOT (("rating" IS NULL OR isnan("rating"))) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1) ELSE "rating" END AS "rating",
       coalesce("rated_at", (SELECT v FROM (SELECT "rated_at" AS v, count(*) AS c FROM ratings WHERE NOT ("rated_at" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "rated_at",
       coalesce("received_at", (SELECT v FROM (SELECT "received_at" AS v, count(*) AS c FROM ratings WHERE NOT ("received_at" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "received_at",
       coalesce("watched_on", (SELECT v FROM (SELECT "watched_on" AS v, count(*) AS c FROM ratings WHERE NOT ("watched_on" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "watched_on",
       coalesce("device", (SELECT v FROM (SELECT "device" AS v, count(*) AS c FROM ratings WHERE NOT ("device" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "device",
       coalesce("review_text", (SELECT v FROM (SELECT "review_text" AS v, count(*) AS c FROM ratings WHERE NOT ("review_text" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "review_text",
       coalesce("helpful_votes", (SELECT v FROM (SELECT "helpful_votes" AS v, count(*) AS c FROM ratings WHERE NOT ("helpful_votes" IS NULL) AND rated_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "helpful_votes"
FROM ratings WHERE rated_at >= TIMESTAMP '2023-01-01 00:00:00'
