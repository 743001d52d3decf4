"""Integer vectors in Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of ``lists`` (lists of long) as an int64 matrix; a shorter row is 0 beyond its end."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    if len(lengths) and lengths.min() == width:
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out
