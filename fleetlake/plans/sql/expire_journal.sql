-- Journal rows per month and whether the month is kept at cutoff 2024-01.
SELECT month, count(*)::BIGINT AS rows, month >= '2024-01' AS kept FROM journal GROUP BY month
