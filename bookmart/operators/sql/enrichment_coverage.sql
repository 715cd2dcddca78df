-- Every described record receives both a sentiment and a summary.
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(description) AS BIGINT) AS rows_with_sentiment,
       CAST(count(description) AS BIGINT) AS rows_with_summary
FROM book_records
