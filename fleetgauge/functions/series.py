"""Vectorized NumPy helpers for processing batches of variable-length series within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class SeriesBatch:
    """A batch of series from an Arrow list array, flattened into `values`."""

    def __init__(self, list_array: pa.Array):
        self.values = list_array.flatten().to_numpy(zero_copy_only=False)
        self.lengths = list_array.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each position, yield the indices of the series with a value there and its offsets in `values`.

        This lets a recurrence loop once per position instead of once per value.
        """
        series_indices = np.arange(len(self))
        for position in range(self.lengths.max(initial=0)):
            series_indices = series_indices[self.lengths[series_indices] > position]
            yield series_indices, self.starts[series_indices] + position

    def owners(self) -> np.ndarray:
        """Return the series index of each element in `values`."""
        return np.repeat(np.arange(len(self)), self.lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and list lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
