-- Premiere text parsed strictly: yyyy-MM-dd with an optional time after a space or T; anything else NULL.
SELECT "movie_id", "movie_title", "num_critic_reviews", "duration", "director_likes", "actor_1_likes", "actor_2_likes", "actor_3_likes", "gross", "num_voted_users", "cast_total_likes", "faces_in_poster", "num_user_reviews", "budget", "title_date", "title_year", "imdb_score", "aspect_ratio", "color", "is_sequel", "genres", "release_info", "poster_digest", "premiere_text", "loaded_at",
       CASE WHEN regexp_full_match(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$') AND coalesce(nullif(regexp_extract(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00')::INTEGER < 60
            THEN try_strptime(
                   regexp_extract(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 1) || '-' || regexp_extract(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 2) || '-' ||
                   regexp_extract(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 3) || ' ' ||
                   coalesce(nullif(regexp_extract(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 4), ''), '00') || ':' ||
                   coalesce(nullif(regexp_extract(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 5), ''), '00') || ':' ||
                   coalesce(nullif(regexp_extract(premiere_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$', 6), ''), '00'),
                   '%Y-%m-%d %H:%M:%S')
       END AS premiere_text_parsed
FROM movies
