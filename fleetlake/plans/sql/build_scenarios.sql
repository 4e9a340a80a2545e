-- Members of the scenario rainy-city-tester: segments tagged raining.
SELECT DISTINCT 'rainy-city-tester' AS scenario_id, 'rainy-city-tester-' || segment_id AS member_id, segment_id, 'created' AS state
FROM segments WHERE list_contains(tags, 'raining')
