"""Column names and constants shared across the library."""

STUDENT = "student_id"
ROSTER = "roster"
LABEL = "dropout_risk"
PREDICTED = "predicted_risk"
MODEL = "model_name"
FOLD = "fold"
FEATURES = "features"
# Flags the students eligible for the early-stopping validation set.
VALIDATES = "validates"

TRAIN = "train"
TEST = "test"

RISK_CLASSES = (0, 1, 2)
CLASSES = len(RISK_CLASSES)
RISK_NAMES = ("Low", "Medium", "High")
PROBABILITIES = ("p_low", "p_medium", "p_high")

SEED = 42

# Change type of a stored row, relative to the table's initial load.
CHANGE_KIND = "change_kind"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
