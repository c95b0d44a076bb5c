-- Numeric rating columns filled with their maximum.
SELECT coalesce("rating_id", (SELECT max("rating_id") FROM ratings)) AS "rating_id",
       coalesce("movie_id", (SELECT max("movie_id") FROM ratings)) AS "movie_id",
       coalesce("user_id", (SELECT max("user_id") FROM ratings)) AS "user_id",
       CASE WHEN ("rating" IS NULL OR isnan("rating")) THEN (SELECT max(CASE WHEN isnan("rating") THEN NULL ELSE "rating" END) FROM ratings) ELSE "rating" END AS "rating",
       "rated_at",
       "received_at",
       "watched_on",
       "device",
       "review_text",
       coalesce("helpful_votes", (SELECT max("helpful_votes") FROM ratings)) AS "helpful_votes"
FROM ratings
