-- Mode of each rating column with gaps; ties go to the smallest value.
SELECT 'rating_id' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("rating_id" IS NULL) AND TRUE GROUP BY "rating_id"))::BIGINT AS value_count, (SELECT v FROM (SELECT "rating_id" AS v, count(*) AS c FROM ratings WHERE NOT ("rating_id" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, NULL::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "rating_id" IS NULL) > 0
UNION ALL
SELECT 'movie_id' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("movie_id" IS NULL) AND TRUE GROUP BY "movie_id"))::BIGINT AS value_count, (SELECT v FROM (SELECT "movie_id" AS v, count(*) AS c FROM ratings WHERE NOT ("movie_id" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, NULL::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "movie_id" IS NULL) > 0
UNION ALL
SELECT 'user_id' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("user_id" IS NULL) AND TRUE GROUP BY "user_id"))::BIGINT AS value_count, (SELECT v FROM (SELECT "user_id" AS v, count(*) AS c FROM ratings WHERE NOT ("user_id" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, NULL::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "user_id" IS NULL) > 0
UNION ALL
SELECT 'rating' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT (("rating" IS NULL OR isnan("rating"))) AND TRUE GROUP BY "rating"))::BIGINT AS value_count, NULL::BIGINT AS fill_bigint, (SELECT v FROM (SELECT "rating" AS v, count(*) AS c FROM ratings WHERE NOT (("rating" IS NULL OR isnan("rating"))) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, NULL::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE ("rating" IS NULL OR isnan("rating"))) > 0
UNION ALL
SELECT 'rated_at' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("rated_at" IS NULL) AND TRUE GROUP BY "rated_at"))::BIGINT AS value_count, NULL::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, NULL::DATE AS fill_date, (SELECT v FROM (SELECT "rated_at" AS v, count(*) AS c FROM ratings WHERE NOT ("rated_at" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "rated_at" IS NULL) > 0
UNION ALL
SELECT 'received_at' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("received_at" IS NULL) AND TRUE GROUP BY "received_at"))::BIGINT AS value_count, NULL::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, NULL::DATE AS fill_date, (SELECT v FROM (SELECT "received_at" AS v, count(*) AS c FROM ratings WHERE NOT ("received_at" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "received_at" IS NULL) > 0
UNION ALL
SELECT 'watched_on' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("watched_on" IS NULL) AND TRUE GROUP BY "watched_on"))::BIGINT AS value_count, NULL::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, (SELECT v FROM (SELECT "watched_on" AS v, count(*) AS c FROM ratings WHERE NOT ("watched_on" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "watched_on" IS NULL) > 0
UNION ALL
SELECT 'device' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("device" IS NULL) AND TRUE GROUP BY "device"))::BIGINT AS value_count, NULL::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, (SELECT v FROM (SELECT "device" AS v, count(*) AS c FROM ratings WHERE NOT ("device" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::VARCHAR AS fill_string, NULL::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "device" IS NULL) > 0
UNION ALL
SELECT 'review_text' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("review_text" IS NULL) AND TRUE GROUP BY "review_text"))::BIGINT AS value_count, NULL::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, (SELECT v FROM (SELECT "review_text" AS v, count(*) AS c FROM ratings WHERE NOT ("review_text" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::VARCHAR AS fill_string, NULL::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "review_text" IS NULL) > 0
UNION ALL
SELECT 'helpful_votes' AS column_name, 'mode' AS strategy, (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings WHERE NOT ("helpful_votes" IS NULL) AND TRUE GROUP BY "helpful_votes"))::BIGINT AS value_count, (SELECT v FROM (SELECT "helpful_votes" AS v, count(*) AS c FROM ratings WHERE NOT ("helpful_votes" IS NULL) AND TRUE GROUP BY 1) ORDER BY c DESC, v ASC LIMIT 1)::BIGINT AS fill_bigint, NULL::DOUBLE AS fill_double, NULL::VARCHAR AS fill_string, NULL::DATE AS fill_date, NULL::TIMESTAMP AS fill_timestamp FROM ratings HAVING count(*) FILTER (WHERE "helpful_votes" IS NULL) > 0
