-- The hundred most recently updated K7 segments.
SELECT row_number() OVER (ORDER BY updated_at DESC, segment_id)::INT AS rank, segment_id, updated_at
FROM segments WHERE project_name = 'K7' ORDER BY updated_at DESC, segment_id LIMIT 100
