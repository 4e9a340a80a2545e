"""fleetlake: set-at-a-time Spark jobs over a catalogue of vehicle test-drive recordings.

Drives (one recording session of one car) are split into segments (one file each),
segments into sensors, and sensors into re-simulated sensor versions. The jobs in
this package derive that catalogue from file listings, place drives on storage
clusters, search and change the catalogue in bulk, reconcile copies, plan shipments
under capacity limits and report on fleet, storage and ingest activity.

Every job is a function from DataFrames to DataFrames; ``fleetlake.plans`` wires them
to tables stored as Parquet under one folder.
"""

__all__ = ["functions", "model", "operators", "plans", "session", "sources", "streaming"]
