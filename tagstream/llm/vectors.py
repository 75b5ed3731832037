"""Arrow columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and float64 values of the vectors with exactly ``size`` entries, all finite."""
    lengths = pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(places)).flatten().cast(pa.float64())
    matrix = entries.to_numpy(zero_copy_only=False).reshape(len(places), size)
    finite = np.isfinite(matrix).all(axis=1)
    return places[finite], matrix[finite]


def scaled(matrix: np.ndarray, factor: int, most: int) -> np.ndarray:
    """floor(factor * entry) as int64; an entry beyond ``most`` either way is an error."""
    whole = np.floor(matrix * factor)
    if np.abs(whole).max(initial=0) > most:
        raise ValueError(f"vector entries must lie within {most // factor} of 0")
    return whole.astype(np.int64)
