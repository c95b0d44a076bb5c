-- Every rating event with what was known about its user and film when it was made.
WITH events AS (SELECT DISTINCT ON (rating_id) * FROM ratings),
valid AS (
    SELECT user_id, movie_id, received_at, rating FROM events
    WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 10 AND rating * 2 = floor(rating * 2)
),
users AS (
    SELECT e.rating_id, count(v.rating) AS n, avg(v.rating) AS mean
    FROM events e LEFT JOIN valid v ON v.user_id = e.user_id AND v.received_at < e.rated_at GROUP BY ALL
),
films AS (
    SELECT e.rating_id, count(v.rating) AS n, avg(v.rating) AS mean
    FROM events e LEFT JOIN valid v ON v.movie_id = e.movie_id AND v.received_at < e.rated_at GROUP BY ALL
)
SELECT e.rating_id, e.movie_id, e.user_id, e.rating, e.rated_at, u.n AS user_count, u.mean AS user_mean, f.n AS film_count, f.mean AS film_mean
FROM events e JOIN users u USING (rating_id) JOIN films f USING (rating_id)
