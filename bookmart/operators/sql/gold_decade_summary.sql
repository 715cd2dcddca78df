-- Per decade and century: summed books, equal-weight mean of rounded yearly means, extremes.
WITH
{silver},
{decades}
SELECT decade, century, total_books, avg_rating, min_rating, max_rating FROM summary
