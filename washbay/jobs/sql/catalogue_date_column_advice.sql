-- Date-like catalogue columns: date and timestamp types, and text columns whose present values mostly parse.
WITH c AS (
SELECT 'title_date' AS column_name, true AS qualifies, 'column title_date has a date or timestamp type' AS explanation
UNION ALL
SELECT 'loaded_at' AS column_name, true AS qualifies, 'column loaded_at has a date or timestamp type' AS explanation
UNION ALL
SELECT 'movie_title', count("movie_title") > 0 AND count(CASE WHEN regexp_full_match("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END)::DOUBLE / count("movie_title") >= 0.9,
       printf('%d of %d present text values of column %s parse as dates', count(CASE WHEN regexp_full_match("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("movie_title", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END), count("movie_title"), 'movie_title') FROM movies
UNION ALL
SELECT 'director_likes', count("director_likes") > 0 AND count(CASE WHEN regexp_full_match("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END)::DOUBLE / count("director_likes") >= 0.9,
       printf('%d of %d present text values of column %s parse as dates', count(CASE WHEN regexp_full_match("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("director_likes", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END), count("director_likes"), 'director_likes') FROM movies
UNION ALL
SELECT 'color', count("color") > 0 AND count(CASE WHEN regexp_full_match("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END)::DOUBLE / count("color") >= 0.9,
       printf('%d of %d present text values of column %s parse as dates', count(CASE WHEN regexp_full_match("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("color", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END), count("color"), 'color') FROM movies
UNION ALL
SELECT 'premiere_text', count("premiere_text") > 0 AND count(CASE WHEN regexp_full_match("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END)::DOUBLE / count("premiere_text") >= 0.9,
       printf('%d of %d present text values of column %s parse as dates', count(CASE WHEN regexp_full_match("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60 THEN try_strptime(
      regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' || regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
      coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
      coalesce(nullif(regexp_extract("premiere_text", '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'), '%Y-%m-%d %H:%M:%S') END), count("premiere_text"), 'premiere_text') FROM movies
)
SELECT column_name, 'year' AS action, explanation, (SELECT count(*) FROM c WHERE qualifies) >= 2 AS duration_possible
FROM c WHERE qualifies
