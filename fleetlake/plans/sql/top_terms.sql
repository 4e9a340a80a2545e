-- The ten projects with most drive rows, ties to the smaller name.
SELECT project_name, count(*)::BIGINT AS value FROM drives WHERE project_name IS NOT NULL GROUP BY 1 ORDER BY value DESC, project_name LIMIT 10
