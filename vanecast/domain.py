"""Domain constants shared across the library."""

# Target variables that are forecast, corrected, blended and scored.
TEMPERATURE = "temperature_c"
PRECIPITATION = "precipitation_mm"
WIND_SPEED = "wind_speed_ms"
VARIABLES = (TEMPERATURE, PRECIPITATION, WIND_SPEED)
NON_NEGATIVE_VARIABLES = (PRECIPITATION, WIND_SPEED)

# All measurement columns in an observation or model run.
MEASURES = (
    *VARIABLES,
    "wind_direction_deg",
    "humidity_pct",
    "pressure_hpa",
    "cloud_cover_pct",
)

# Observation sources. The hourly primary source is the ground truth for scoring forecasts.
PRIMARY_SOURCE = "primary"
BACKUP_SOURCE = "backup"

# The gridded model whose runs get a local bias correction.
GRID_MODEL = "gfs"

# Values of model_version in the predictions table.
RAW_VERSION = "gfs_raw"
CORRECTED_VERSION = "gfs_corrected"
AIFS_VERSION = "aifs_raw"
ICON_VERSION = "icon_raw"
BASELINE_VERSION = "primary_baseline_v0"
ENSEMBLE_VERSION = "ensemble"
TREES_VERSION = "gfs_trees"
NOWCAST_VERSION = "nowcast"

# Model versions blended by the ensemble, in the same order as the stored weights.
ENSEMBLE_MEMBERS = (
    CORRECTED_VERSION,
    RAW_VERSION,
    AIFS_VERSION,
    ICON_VERSION,
    BASELINE_VERSION,
)
