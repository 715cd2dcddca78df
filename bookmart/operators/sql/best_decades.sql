-- The ten decades with the best equal-weight mean rating, ties to the earliest year.
WITH
{silver},
{decades}
SELECT decade, century, total_books, avg_rating FROM summary
ORDER BY avg_rating DESC NULLS LAST, first_year LIMIT 10
