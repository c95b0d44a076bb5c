-- NULLs, values with a non-letter and values with a letter per rating text column.
SELECT 'device' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "device" IS NULL)::BIGINT AS null_count, count(*) FILTER (WHERE regexp_matches("device", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("device", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM ratings
UNION ALL
SELECT 'review_text' AS column_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE "review_text" IS NULL)::BIGINT AS null_count, count(*) FILTER (WHERE regexp_matches("review_text", '[^a-zA-Z ]'))::BIGINT AS non_alpha_count, count(*) FILTER (WHERE regexp_matches("review_text", '[a-zA-Z]'))::BIGINT AS with_letter_count FROM ratings
