-- Immediate subdirectories of every listing root, ignored system folders dropped.
SELECT DISTINCT root, name AS dir_name, root || '/' || name AS source_path FROM file_entries
WHERE is_dir AND parent = root AND name NOT IN ('lost+found', 'System Volume Information')
