-- One row per event, invalid events left out, gaps in watch date, device and review filled
-- by mode over the rows left, reviews stripped to ASCII letters and spaces, ratings min-max scaled.
WITH events AS (SELECT DISTINCT * FROM ratings),
known AS (SELECT DISTINCT movie_id FROM movies),
valid AS (
  SELECT e.* FROM events e LEFT JOIN known k ON e.movie_id = k.movie_id
  WHERE e.movie_id IS NOT NULL AND k.movie_id IS NOT NULL
    AND NOT (e.rating IS NULL OR isnan(e.rating) OR e.rating < 0.5 OR e.rating > 10 OR e.rating * 2 <> floor(e.rating * 2))
    AND NOT coalesce(e.watched_on > e.rated_at::DATE, false)
),
s AS (SELECT min(rating) AS lo, max(rating) AS hi FROM valid)
SELECT "rating_id", "movie_id", "user_id", "rating", "rated_at", "received_at", coalesce("watched_on", (SELECT v FROM (SELECT "watched_on" AS v, count(*) AS c FROM valid WHERE "watched_on" IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS "watched_on", coalesce("device", (SELECT v FROM (SELECT "device" AS v, count(*) AS c FROM valid WHERE "device" IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS "device", regexp_replace(coalesce(review_text, (SELECT v FROM (SELECT review_text AS v, count(*) AS c FROM valid WHERE review_text IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)), '[^a-zA-Z ]', '', 'g') AS review_text, "helpful_votes",
       CASE WHEN rating IS NULL OR isnan(rating) THEN NULL WHEN s.hi = s.lo THEN 0.5 ELSE (rating - s.lo) / (s.hi - s.lo) END AS normalized_rating
FROM valid, s
