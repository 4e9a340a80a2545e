"""Catalogue model: enumerations, declared fields and protected fields.

The values below must match the catalogue's own model exactly, because states are
checked by exact membership and protected fields decide whether a change is refused.
"""

from __future__ import annotations

# Drive states, default first.
DRIVE_STATES = [
    "created", "copying", "copy_failed", "copied", "processing",
    "processing_failed", "processed", "verified", "keep", "deleted",
]
# Drive shipping (FLC) states, default first.
FLC_STATES = ["not_ready", "ready", "invalid_data", "shipping", "shipped", "shipping_failed"]
# Segment states, default first.
SEGMENT_STATES = ["created", "started", "completed", "failed", "deleted"]
# Sensor types.
SENSOR_TYPES = ["FLC", "FLR", "FSRL", "FSRR", "SOD", "EH"]
# Sensor states, default first.
SENSOR_STATES = ["created", "shipping", "shipped", "shipping_failed", "invalid_data"]
# Sensor version states, default first.
VERSION_STATES = ["created", "requested", "started", "failed", "completed"]
# Scenario and scenario member states, default first.
SCENARIO_STATES = ["created", "running", "failed", "completed"]
# Reader status, default first.
READER_STATUS = ["empty", "active", "inactive"]
# Reader and cartridge ingest states, default first.
INGEST_STATES = ["idle", "processing", "failed", "processed"]
# USB reader mount states (default is unmounted).
MOUNT_STATES = ["mounted", "unmounted"]
# Cartridge workflow types, default first.
WORKFLOW_TYPES = ["CAR", "FLC_INGEST", "FLC_EGEST"]
# Journal log levels.
LOG_LEVELS = ["INFO", "WARNING", "ERROR", "CRITICAL", "DEBUG"]

# Storage areas of a cluster.
AREAS = ["raw", "perm", "resim", "output", "useroutput"]

# Directory names that are never drive folders on a cartridge.
IGNORED_DIRECTORIES = ["lost+found", "System Volume Information"]

# Declared drive columns (everything else lives in `extra`).
DRIVE_FIELDS = [
    "drive_id", "car_id", "project_name", "cluster_id", "ingest_station",
    "logged_at", "updated_at", "nfs_host", "smb_host", "smb_share",
    "source_path", "target_path", "state", "flc_state", "tags", "size",
    "file_count", "ingest_duration",
]
# Drive fields that bulk changes may touch; every other column is protected.
DRIVE_UNPROTECTED = ["ingest_station", "flc_state"]
DRIVE_PROTECTED = [f for f in [*DRIVE_FIELDS, "month", "extra"] if f not in DRIVE_UNPROTECTED]

# Key fields of a sensor version that updates silently ignore.
VERSION_KEY_FIELDS = ["sensorversion_id", "sensor_id", "version"]

# Segment annotation columns (never protected, often null).
SEGMENT_ANNOTATIONS = [
    "Weather", "TimeOfDay", "Country", "Temperature", "Distance",
    "VelocityMax", "VelocityMin", "VelocityMean", "LatitudeMax", "LatitudeMin",
    "LongitudeMax", "LongitudeMin", "AltitudeMax", "AltitudeMin",
    "raw_vpcap_size", "SpeedLimit", "TimeLogged", "is_first_segment", "is_last_segment",
]

# Points per unit of weight on the placement ring.
RING_POINTS_PER_WEIGHT = 160

# Default report clock and look-back.
DEFAULT_AS_OF = "2025-01-01T00:00:00Z"
DEFAULT_LOOKBACK_DAYS = 365
