-- Segments removed per drive named by a drive delete request.
WITH p AS (SELECT DISTINCT doc_id AS drive_id FROM change_requests WHERE entity = 'drive' AND op = 'delete')
SELECT p.drive_id, count(s.segment_id)::BIGINT AS deleted FROM p LEFT JOIN segments s USING (drive_id) GROUP BY p.drive_id
