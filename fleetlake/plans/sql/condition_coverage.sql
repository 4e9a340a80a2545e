SELECT coalesce(nullif(lower(trim(Weather, ' ')), ''), 'unknown') AS weather, coalesce(nullif(lower(trim(TimeOfDay, ' ')), ''), 'unknown') AS time_of_day,
       coalesce(nullif(lower(trim(Country, ' ')), ''), 'unknown') AS country, count(*) AS segment_count,
       coalesce(sum(greatest(epoch_us(ended_at) - epoch_us(started_at), 0)), 0) / 1e6 AS seconds,
       coalesce(sum(Distance::DOUBLE) FILTER (NOT isnan(Distance)), 0) AS distance, count(*) FILTER (NOT isnan(Distance)) AS distance_count
FROM segments GROUP BY ALL
