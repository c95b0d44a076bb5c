-- Per calendar day of the event time: events, missing ratings and mean present rating.
SELECT rated_at::DATE AS event_day, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE rating IS NULL OR isnan(rating))::BIGINT AS missing_ratings,
       avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS mean_rating
FROM ratings GROUP BY 1
