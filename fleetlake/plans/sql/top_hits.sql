-- The hundred most recently updated segments, ties to the smaller id.
SELECT * FROM segments ORDER BY updated_at DESC NULLS LAST, segment_id LIMIT 100
