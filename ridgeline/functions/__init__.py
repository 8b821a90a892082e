"""Column expressions: everything here runs inside Spark's generated code, no Python per row."""

from ridgeline.functions.dates import extract_year, hour_of_day, time_of_day
from ridgeline.functions.hashing import poisson_copies, uniform_hash
from ridgeline.functions.text import clean_title, label_from_path, path_segment
from ridgeline.functions.vectors import (
    approx_equal, cosine, dot, l2_norm, squared_distance)
