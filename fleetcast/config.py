"""Constants shared by every job."""

# The subsystem whose interruptions count as unscheduled maintenance.
WATCHED_SUBSYSTEM = "3453"

# Days of look-ahead: a day is positive when an interruption starts on it or
# on one of the following HORIZON_DAYS - 1 days.
HORIZON_DAYS = 7

# Class names of the training label, and their numeric codes.
MAINTENANCE = "Maintenance"
NON_MAINTENANCE = "NonMaintenance"
LABEL_CODES = {NON_MAINTENANCE: 0, MAINTENANCE: 1}

# The aircraft-day grain that features, labels and requests join on.
KEY = ["aircraft_id", "day"]

# Model features, in the order the tree sees them (unscaled).
FEATURES = ["flight_hours", "flight_cycles", "delayed_minutes", "sensor_avg"]

# Decision tree settings: Gini impurity, depth 5, 32 bins, one row per leaf,
# no minimum gain.
TREE_PARAMS = {
    "impurity": "gini",
    "maxDepth": 5,
    "maxBins": 32,
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
}

# Share of matrix rows that go to the training part.
TRAIN_FRACTION = 0.7

# Seed of every hash-based random assignment (splits, folds, holdouts).
SEED = 42
