SELECT * REPLACE (
  CASE WHEN regexp_full_match(trim(director_likes, ' "'), '-?[0-9]+') THEN try_cast(trim(director_likes, ' "') AS BIGINT) END AS director_likes)
FROM movies
