"""Default settings shared across jobs."""

SPLITS = ("train", "test")
TARGET_CATEGORY = "news"
SEED = 42

# Dimension of item and user vectors.
EMBEDDING_DIM = 100

# Items with fewer occurrences than this in user histories belong to the long tail.
MIN_OCCURRENCES = 5

# Number of items per recommendation list.
NUM_RECOMMENDATIONS = 20

# Number of examples per training batch.
BATCH_SIZE = 8192
