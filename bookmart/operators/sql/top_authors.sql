-- The ten best-rated authors with at least three books.
WITH
{silver},
per_book AS (
  SELECT book_key, count(c) AS n, sum(c) AS s, min(yr) AS y0, max(yr) AS y1 FROM fact GROUP BY book_key),
gap AS (
  SELECT author_name, count(*) AS total_books, sum(n) AS n, sum(s) AS s, min(y0) AS y0, max(y1) AS y1
  FROM bridge JOIN per_book USING (book_key) GROUP BY author_name),
rated AS (
  SELECT *, CASE WHEN n > 0 THEN CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                                           ELSE -((2 * (-s) + n) // (2 * n)) END AS DOUBLE) / 100 END AS avg_rating
  FROM gap)
SELECT author_name, CAST(total_books AS BIGINT) AS total_books, avg_rating, CAST(y1 - y0 AS BIGINT) AS career_span_years
FROM rated WHERE total_books >= 3
ORDER BY avg_rating DESC NULLS LAST, author_name LIMIT 10
