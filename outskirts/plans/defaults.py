"""Default parameters for the built-in jobs."""

from outskirts.params import Frequency

# An outlier has at most MAX_NEIGHBORS points within RADIUS. Reports list TOP_ROWS outliers and cells.
RADIUS = 10.0
MAX_NEIGHBORS = 5
TOP_ROWS = 20

# Clustering.
N_CENTERS = 32
N_GROUPS = 64

VECTOR_DIMS = 8
EMBEDDING_DIMS = 64

# Frequent items. Jobs on a stream prefix read the first PREFIX_PERCENT percent of the stream.
FREQUENCY = Frequency(phi=0.015, epsilon=0.005, delta=0.01)
SAMPLE_SIZE = 1_000
PREFIX_PERCENT = 80
