-- Distinct book rows linked to each author through the bridge.
WITH
{silver}
SELECT author_name, CAST(count(DISTINCT book_key) AS BIGINT) AS total_books FROM bridge GROUP BY author_name
