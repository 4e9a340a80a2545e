-- Journal entries per UTC day, repeats counted.
SELECT date_trunc('day', updated_at AT TIME ZONE 'UTC') AS bucket, count(*)::BIGINT AS entries
FROM journal GROUP BY 1
