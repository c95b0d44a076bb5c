-- Non-numeric rating columns filled with their mode.
SELECT "rating_id",
       "movie_id",
       "user_id",
       "rating",
       coalesce("rated_at", (SELECT v FROM (SELECT "rated_at" AS v, count(*) AS c FROM ratings WHERE NOT ("rated_at" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "rated_at",
       coalesce("received_at", (SELECT v FROM (SELECT "received_at" AS v, count(*) AS c FROM ratings WHERE NOT ("received_at" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "received_at",
       coalesce("watched_on", (SELECT v FROM (SELECT "watched_on" AS v, count(*) AS c FROM ratings WHERE NOT ("watched_on" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "watched_on",
       coalesce("device", (SELECT v FROM (SELECT "device" AS v, count(*) AS c FROM ratings WHERE NOT ("device" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "device",
       coalesce("review_text", (SELECT v FROM (SELECT "review_text" AS v, count(*) AS c FROM ratings WHERE NOT ("review_text" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)) AS "review_text",
       "helpful_votes"
FROM ratings
