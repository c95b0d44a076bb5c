-- The catalogue's top-level text columns.
SELECT "movie_title", "director_likes", "color", "premiere_text" FROM movies
