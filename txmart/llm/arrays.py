"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def min_per_run(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the minimum of each element's run. `is_start` marks where the runs begin."""
    return np.minimum.reduceat(values, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]


def totals(group_ids: np.ndarray, counts: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum `counts` for each group id from 0 to `num_groups - 1`, using exact integer arithmetic."""
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, counts.astype(np.int64))
    return sums


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries present in `sorted_keys`, and the indices of the matching keys."""
    indices = np.searchsorted(sorted_keys, queries)
    found = (
        sorted_keys.take(indices, mode="clip") == queries
        if len(sorted_keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any span. Spans may overlap."""
    starts, ends = merge_spans(starts, ends)
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap or are adjacent."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def portions(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges, each with at most `chunk_size` values plus one extra row."""
    start_rows = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_size))
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def struct_array(**columns) -> pa.Array:
    """Build an Arrow struct array from named Arrow or NumPy arrays."""
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric list column, which must not contain nulls."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls(
            array.flatten().to_numpy(),
            sizes_to_offsets(array.value_lengths().to_numpy()),
        )

    @classmethod
    def grouped(
        cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Group values into `num_rows` rows by `row_ids`, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_ids, np.arange(num_rows + 1)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `addends`, an array aligned with `values`."""
        sums = np.zeros(len(self), np.result_type(addends, np.int64))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            addends, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        return Ragged(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def distinct(self) -> "Ragged":
        """Deduplicate and sort the values within each row."""
        uniques, codes = np.unique(self.values, return_inverse=True)
        pairs = np.sort(self.rows() * len(uniques) + codes)
        row_ids, codes = np.divmod(pairs[run_start_mask(pairs)], max(len(uniques), 1))
        return Ragged.grouped(uniques[codes], row_ids, len(self))

    def portions(self, chunk_size: int) -> Iterator["Ragged"]:
        """Yield consecutive rows in chunks of about `chunk_size` values."""
        for start, end in portions(self.bounds, chunk_size):
            bounds = self.bounds[start : end + 1]
            yield Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values.tobytes())]
        )

    def to_lists(self, items: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array of the values, or of `items` aligned with them."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values if items is None else items
        )
