-- Files under the return folder whose directory has no subdirectory, listed or implied.
WITH e AS (SELECT parent, name, bool_or(is_dir) AS is_dir, max(size) AS size, max(digest) AS digest FROM file_entries GROUP BY parent, name),
u AS (SELECT * FROM e WHERE parent = '/ifs/resim-drop' OR starts_with(parent, '/ifs/resim-drop/'))
SELECT f.parent, f.name, f.size FROM u f WHERE NOT f.is_dir
  AND NOT EXISTS (SELECT 1 FROM u x WHERE x.is_dir AND x.parent = f.parent)
  AND NOT EXISTS (SELECT 1 FROM u x WHERE starts_with(x.parent, f.parent || '/'))
