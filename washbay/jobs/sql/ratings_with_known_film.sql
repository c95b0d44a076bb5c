WITH events AS (SELECT DISTINCT ON (rating_id) * FROM ratings),
films AS (SELECT DISTINCT ON (movie_id, loaded_at) * FROM movies)
SELECT e.*, f.* EXCLUDE (movie_id)
FROM events e ASOF LEFT JOIN films f ON e.movie_id = f.movie_id AND e.rated_at >= f.loaded_at
