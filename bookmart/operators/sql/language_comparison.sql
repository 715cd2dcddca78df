-- Every language with a fact: books, mean rating and distance from the overall mean.
WITH
{silver},
overall AS (SELECT sum(c) AS big_s, count(c) AS big_n FROM fact),
g AS (
  SELECT language_code, count(DISTINCT book_key) AS total_books, count(c) AS n, sum(c) AS s
  FROM fact WHERE language_code IS NOT NULL GROUP BY language_code),
r AS (
  SELECT g.*, coalesce(l.language_name, g.language_code) AS language_name,
         CAST(g.s AS HUGEINT) * o.big_n - CAST(o.big_s AS HUGEINT) * g.n AS p, CAST(g.n AS HUGEINT) * o.big_n AS q
  FROM g CROSS JOIN overall o LEFT JOIN labels l ON g.language_code = l.language_code)
SELECT language_code, language_name, CAST(total_books AS BIGINT) AS total_books,
       CASE WHEN n > 0 THEN CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                                      ELSE -((2 * (-s) + n) // (2 * n)) END AS DOUBLE) / 100 END AS avg_rating,
       CASE WHEN n > 0 THEN CAST(CASE WHEN p >= 0 THEN (2 * p + q) // (2 * q)
                                      ELSE -((2 * (-p) + q) // (2 * q)) END AS DOUBLE) / 100 END
         AS rating_vs_overall_avg
FROM r ORDER BY total_books DESC, language_code
