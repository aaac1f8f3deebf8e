-- Each date's means of the uncleaned observations.
SELECT formatted_date, avg(COLUMNS('^(.*_c|humidity|.*_kmh?|.*_millibars)$')) AS 'avg_\0'
FROM typed_observations WHERE dated GROUP BY formatted_date
