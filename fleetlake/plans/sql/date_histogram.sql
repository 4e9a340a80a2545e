-- Journal rows per UTC day.
SELECT date_trunc('day', updated_at) AS bucket, count(*)::BIGINT AS value FROM journal GROUP BY 1
