-- Export, mount and share paths of the five storage areas of every cluster.
SELECT cluster_id, area, path_prefix || '/' || cluster_id || '/' || area AS export,
  path_prefix || '/' || cluster_id || '/' || area AS mount, '\\' || smb_host || '\' || area AS share, available, weight
FROM storage_clusters, (VALUES ('raw'), ('perm'), ('resim'), ('output'), ('useroutput')) a(area)
