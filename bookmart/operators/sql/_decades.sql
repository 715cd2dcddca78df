years AS (
  SELECT yr, count(DISTINCT book_key) AS total_books, count(c) AS n, sum(c) AS s, min(c) AS lo, max(c) AS hi
  FROM fact WHERE yr IS NOT NULL GROUP BY yr),
yearly AS (
  SELECT yr, total_books, lo, hi,
         CASE WHEN n > 0 THEN CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                                        ELSE -((2 * (-s) + n) // (2 * n)) END AS BIGINT) END AS avg_c,
         CAST(yr - ((yr % 10) + 10) % 10 AS VARCHAR) || 's' AS decade,
         CASE WHEN yr < 0 THEN 'BC' WHEN yr <= 999 THEN '1st Millennium'
              WHEN yr <= 1999 THEN CAST(yr // 100 + 1 AS VARCHAR) || 'th' ELSE '21st' END AS century
  FROM years),
decades AS (
  SELECT decade, century, CAST(sum(total_books) AS BIGINT) AS total_books, count(avg_c) AS n, sum(avg_c) AS s,
         CAST(min(lo) AS DOUBLE) / 100 AS min_rating, CAST(max(hi) AS DOUBLE) / 100 AS max_rating,
         min(yr) AS first_year
  FROM yearly GROUP BY decade, century),
summary AS (
  SELECT decade, century, total_books,
         CASE WHEN n > 0 THEN CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                                        ELSE -((2 * (-s) + n) // (2 * n)) END AS DOUBLE) / 100 END AS avg_rating,
         min_rating, max_rating, first_year
  FROM decades)
