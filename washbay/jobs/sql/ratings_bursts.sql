-- Per user, runs of at least three rating events that each come less than 24 hours after the one before.
WITH events AS (
  SELECT DISTINCT ON (rating_id) user_id, movie_id, rated_at FROM ratings
), steps AS (
  SELECT *, coalesce(rated_at - lag(rated_at) OVER w >= INTERVAL 24 HOUR, true) AS first_of_run
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), runs AS (
  SELECT *, sum(first_of_run::INT) OVER (PARTITION BY user_id ORDER BY rated_at) AS run FROM steps
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at,
       count(*)::BIGINT AS rating_count, count(DISTINCT movie_id)::BIGINT AS film_count
FROM runs GROUP BY user_id, run HAVING count(*) >= 3
