-- Every calendar feature of each rating event.
SELECT rating_id, rated_at, year(rated_at)::INTEGER AS year, month(rated_at)::INTEGER AS month, day(rated_at)::INTEGER AS day,
       hour(rated_at)::INTEGER AS hour, minute(rated_at)::INTEGER AS minute, second(rated_at)::INTEGER AS second,
       CASE WHEN isodow(rated_at) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       (rated_at::DATE - watched_on)::INTEGER AS days_since_watched
FROM ratings
