-- Events failing a check, with the first failing reason.
WITH events AS (SELECT DISTINCT * FROM ratings),
known AS (SELECT DISTINCT movie_id FROM movies),
checked AS (
  SELECT e.rating_id,
         CASE WHEN e.movie_id IS NULL THEN 'missing_movie'
              WHEN k.movie_id IS NULL THEN 'unknown_movie'
              WHEN e.rating IS NULL OR isnan(e.rating) OR e.rating < 0.5 OR e.rating > 10 OR e.rating * 2 <> floor(e.rating * 2) THEN 'bad_rating'
              WHEN e.watched_on > e.rated_at::DATE THEN 'watched_after_rating'
         END AS reason
  FROM events e LEFT JOIN known k ON e.movie_id = k.movie_id
)
SELECT rating_id, reason FROM checked WHERE reason IS NOT NULL
