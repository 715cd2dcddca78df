-- The decade whose dated facts have the highest mean rating, ties to the earliest decade.
WITH
{silver},
d AS (
  SELECT CAST(yr - ((yr % 10) + 10) % 10 AS VARCHAR) || 's' AS decade, yr, c FROM fact WHERE yr IS NOT NULL),
g AS (SELECT decade, count(c) AS n, sum(c) AS s, min(yr) AS first_year FROM d GROUP BY decade HAVING count(c) > 0)
SELECT decade,
       CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n) ELSE -((2 * (-s) + n) // (2 * n)) END AS DOUBLE) / 100
         AS avg_rating
FROM g ORDER BY CAST(s AS DOUBLE) / n DESC, first_year LIMIT 1
