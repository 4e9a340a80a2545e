WITH latest AS (SELECT * FROM sensor_versions QUALIFY row_number() OVER (PARTITION BY sensorversion_id ORDER BY updated_at DESC NULLS LAST, (state = 'completed') DESC NULLS LAST) = 1),
newest AS (SELECT sensor_id, max(version) AS newest FROM latest WHERE state = 'completed' GROUP BY 1),
pairs AS (SELECT DISTINCT asdmoutput_id, p.sensor, p.version FROM (SELECT asdmoutput_id, unnest(sensor_versions) AS p FROM outputs)),
judged AS (SELECT asdmoutput_id, EXISTS (FROM latest l WHERE l.sensor_id = sensor AND l.version = pairs.version) AS known,
                  coalesce((SELECT newest FROM newest n WHERE n.sensor_id = sensor) > version, false) AS newer FROM pairs),
counts AS (SELECT asdmoutput_id, count(*) AS n, count(*) FILTER (NOT known) AS u, count(*) FILTER (known AND newer) AS s FROM judged GROUP BY 1)
SELECT DISTINCT o.asdmoutput_id, o.segment_id, coalesce(n, 0) AS pair_count, coalesce(u, 0) AS unknown_count, coalesce(s, 0) AS stale_count,
       CASE WHEN s > 0 THEN 'stale' WHEN u > 0 OR n IS NULL THEN 'unknown' ELSE 'current' END AS verdict
FROM outputs o LEFT JOIN counts c USING (asdmoutput_id)
