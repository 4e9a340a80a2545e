-- Journal entries per UTC hour, repeats counted (the stream's batch twin).
SELECT date_trunc('hour', updated_at) AS window_start, count(*)::BIGINT AS entries FROM journal GROUP BY 1
