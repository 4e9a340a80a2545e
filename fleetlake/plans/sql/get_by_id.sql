-- Requested drive ids with whether they exist and the current state and tags.
WITH d AS (SELECT * FROM drives QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY updated_at DESC, month DESC) = 1), r AS (SELECT DISTINCT doc_id AS drive_id FROM change_requests WHERE entity = 'drive')
SELECT r.drive_id, d.drive_id IS NOT NULL AS found, d.state, d.tags FROM r LEFT JOIN d USING (drive_id)
