-- Catalogue records with four heavy-tailed columns scaled by the share of present values below.
SELECT *,
    CASE WHEN gross IS NOT NULL
        THEN (rank() OVER (ORDER BY gross NULLS LAST) - 1)::DOUBLE / greatest(count(gross) OVER () - 1, 1) END AS normalized_gross,
    CASE WHEN budget IS NOT NULL
        THEN (rank() OVER (ORDER BY budget NULLS LAST) - 1)::DOUBLE / greatest(count(budget) OVER () - 1, 1) END AS normalized_budget,
    CASE WHEN num_voted_users IS NOT NULL
        THEN (rank() OVER (ORDER BY num_voted_users NULLS LAST) - 1)::DOUBLE / greatest(count(num_voted_users) OVER () - 1, 1) END
        AS normalized_num_voted_users,
    CASE WHEN cast_total_likes IS NOT NULL
        THEN (rank() OVER (ORDER BY cast_total_likes NULLS LAST) - 1)::DOUBLE / greatest(count(cast_total_likes) OVER () - 1, 1) END
        AS normalized_cast_total_likes
FROM movies
