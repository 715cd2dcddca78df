-- Book counts and mean ratings for every subset of language, decade and author.
WITH
{silver},
named AS (
  SELECT f.book_key, f.c, coalesce(l.language_name, f.language_code) AS language_name,
         CAST(CAST(floor(f.yr / 10.0) AS BIGINT) * 10 AS VARCHAR) || 's' AS decade
  FROM fact f LEFT JOIN labels l USING (language_code)),
credited AS (
  SELECT *, NULL AS author_name, false AS by_author FROM named
  UNION ALL
  SELECT n.*, b.author_name, true FROM named n JOIN bridge b USING (book_key)),
leveled AS (
  SELECT book_key, c, author_name, CASE WHEN by_language THEN language_name END AS language_name,
         CASE WHEN by_decade THEN decade END AS decade
  FROM credited, (VALUES (true), (false)) x(by_language), (VALUES (true), (false)) y(by_decade)
  WHERE (NOT by_language OR language_name IS NOT NULL) AND (NOT by_decade OR decade IS NOT NULL)),
summed AS (
  SELECT language_name, decade, author_name, count(DISTINCT book_key) AS total_books, count(c) AS n, sum(c) AS s
  FROM leveled GROUP BY ALL)
SELECT language_name, decade, author_name, CAST(total_books AS BIGINT) AS total_books,
       CASE WHEN n > 0 THEN CAST((2 * s + n) // (2 * n) AS DOUBLE) / 100 END AS avg_rating
FROM summed
