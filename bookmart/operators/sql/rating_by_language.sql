-- Mean fact rating per language name, every fact counted.
WITH
{silver},
named AS (
  SELECT coalesce(l.language_name, f.language_code) AS language_name, f.c
  FROM fact f LEFT JOIN labels l ON f.language_code = l.language_code
  WHERE f.language_code IS NOT NULL),
g AS (SELECT language_name, count(c) AS n, sum(c) AS s FROM named GROUP BY language_name)
SELECT language_name,
       CASE WHEN n > 0 THEN CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                                      ELSE -((2 * (-s) + n) // (2 * n)) END AS DOUBLE) / 100 END AS avg_rating
FROM g
