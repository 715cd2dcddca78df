b AS (SELECT * FROM book_records),
y AS (
  SELECT *, CASE WHEN original_publication_year IS NULL OR isnan(original_publication_year)
                   OR isinf(original_publication_year) THEN NULL
                 ELSE CAST(round(original_publication_year) AS BIGINT) END AS yr
  FROM b),
dbook AS (SELECT row_number() OVER () AS book_key, * FROM (SELECT DISTINCT book_id, title, image_url, description FROM b)),
fact AS (
  SELECT d.book_key, y.language_code, y.yr, y.average_rating, CAST(round(y.average_rating * 100) AS BIGINT) AS c
  FROM y JOIN dbook d ON y.book_id = d.book_id),
names AS (
  SELECT DISTINCT book_id, trim(x, ' ') AS author_name
  FROM b, unnest(string_split(authors, ',')) AS t(x)
  WHERE book_id IS NOT NULL AND trim(x, ' ') <> ''),
bridge AS (SELECT DISTINCT d.book_key, n.author_name FROM names n JOIN dbook d ON n.book_id = d.book_id),
labels AS (SELECT language_code, min(language_name) AS language_name FROM language_labels GROUP BY language_code)
