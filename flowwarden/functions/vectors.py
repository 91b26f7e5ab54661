"""Feature vectors as ``array<double>`` columns, and as NumPy matrices inside Arrow tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.schema import FEATURES


def feature_vector() -> Column:
    """Assemble the feature columns into a single array."""
    return F.expr(f"CAST(array({', '.join(FEATURES)}) AS array<double>)")


def feature_of(name: str) -> Column:
    """Extract a feature by name from the ``features`` column."""
    return F.expr(f"features[{FEATURES.index(name)}]")


def subvector(names: Sequence[str]) -> Column:
    """Select the named features from the ``features`` column as a new vector."""
    indices = ", ".join(str(FEATURES.index(name)) for name in names)
    return F.expr(
        f"transform(CAST(array({indices}) AS array<int>), at -> features[at])"
    )


def name_array(names: Sequence[str]) -> Column:
    """Build a literal array of column names, sent to the JVM as a single expression."""
    return F.split(F.lit("\n".join(names)), "\n")


def feature_name(position: Column | str = "feature_pos") -> Column:
    """Return the column name of the feature at the given vector index."""
    return F.get(name_array(FEATURES), position)


def feature_position(name: Column) -> Column:
    """Return a feature's 0-based vector index, or -1 for an unknown name."""
    return (F.array_position(name_array(FEATURES), name) - 1).cast("int")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(values: pa.Array | np.ndarray, n_lists: int) -> pa.ListArray:
    """Split a flat array into ``n_lists`` equal-length Arrow lists."""
    offsets = np.arange(n_lists + 1, dtype=np.int32) * (len(values) // max(n_lists, 1))
    return pa.ListArray.from_arrays(offsets, values)
