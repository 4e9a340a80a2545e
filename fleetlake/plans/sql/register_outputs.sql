-- Output shares, filled from host and path when missing or empty.
SELECT asdmoutput_id, CASE WHEN coalesce(smb_share, '') <> '' THEN smb_share ELSE '\\' || smb_host || path END AS smb_share
FROM outputs QUALIFY row_number() OVER (PARTITION BY asdmoutput_id ORDER BY created_at) = 1
