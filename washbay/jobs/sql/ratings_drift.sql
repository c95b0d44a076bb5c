WITH cells AS (
  SELECT CASE WHEN rated_at >= TIMESTAMP '2023-01-01' THEN date_trunc('month', rated_at)::DATE END AS m,
    unnest([{c: 'rating', v: CASE WHEN NOT isnan(rating) THEN (rating + 0)::VARCHAR END},
            {c: 'device', v: device}, {c: 'helpful_votes', v: helpful_votes::VARCHAR}], recursive := true)
  FROM ratings),
counts AS (SELECT m, c, v, count(*) AS n FROM cells GROUP BY ALL),
totals AS (SELECT m, c, sum(n) AS total FROM counts GROUP BY ALL),
shares AS (SELECT a.m, a.c, v, n / total AS share FROM counts a JOIN totals t ON t.c = a.c AND t.m IS NOT DISTINCT FROM a.m),
months AS (SELECT * FROM totals WHERE m IS NOT NULL),
every AS (
  SELECT months.m, months.c, v FROM months JOIN (SELECT DISTINCT c, v FROM counts) USING (c)),
compared AS (
  SELECT e.m, e.c, e.v, a.share AS now, b.share AS before
  FROM every e
  LEFT JOIN shares a ON a.m = e.m AND a.c = e.c AND a.v IS NOT DISTINCT FROM e.v
  LEFT JOIN shares b ON b.m IS NULL AND b.c = e.c AND b.v IS NOT DISTINCT FROM e.v)
SELECT m AS month_start, c AS column_name, any_value(total)::BIGINT AS row_count,
  CASE WHEN EXISTS (SELECT 1 FROM totals WHERE m IS NULL)
    THEN sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 END AS distance,
  count(*) FILTER (now IS NOT NULL AND before IS NULL AND v IS NOT NULL) AS new_values
FROM compared JOIN months USING (m, c) GROUP BY m, c
