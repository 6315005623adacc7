-- Each distinct instrument of each listing.
SELECT DISTINCT id, isin FROM refdata WHERE isin IS NOT NULL
