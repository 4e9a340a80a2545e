"""DataFrame-to-DataFrame operators: catalogue reduction, ranking, placement, changes,
search, lineage, reports, ingest and shipping."""
