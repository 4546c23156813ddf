"""Small numpy helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on about this many numbers at a time stays in the processor's cache.
CACHE_BLOCK_ELEMENTS = 1 << 15

Lists = pa.Array | pa.ChunkedArray


def to_matrix(
    vectors: Lists, width: int, dtype: type | None = np.float64
) -> np.ndarray:
    """A column of vectors that all have ``width`` elements, as a matrix. Without ``dtype`` nothing is converted."""
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(
        len(vectors), width
    )


def vectors_of_width(vectors: Lists, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of any vectors have ``width`` elements, and those as a matrix. A null element is NaN."""
    lengths = list_lengths(vectors)
    elements = np.asarray(pc.list_flatten(vectors))[
        np.repeat(lengths == width, lengths)
    ]
    return lengths == width, elements.astype(np.float64, copy=False).reshape(-1, width)


def to_matrix_or_zeros(vectors: Lists, width: int) -> np.ndarray:
    """Any vectors as a matrix, with a zero row for each that is null, of another width or not finite."""
    fits, fitting = vectors_of_width(vectors, width)
    fitting[~np.isfinite(fitting).all(axis=1)] = 0
    if fits.all():
        return fitting
    matrix = np.zeros((len(vectors), width))
    matrix[fits] = fitting
    return matrix


def finite_rows(vectors: Lists, width: int) -> np.ndarray:
    """Which of any vectors have ``width`` elements, all of them finite."""
    fits, fitting = vectors_of_width(vectors, width)
    fits[fits] = np.isfinite(fitting).all(axis=1)
    return fits


def row_bytes(matrix: np.ndarray) -> np.ndarray:
    """Each row as one value of raw bytes. Equal rows give equal bytes: adding 0 turns -0 into 0."""
    return (matrix + 0.0).view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and how often each occurs."""
    _, firsts, copies = np.unique(
        row_bytes(matrix), return_index=True, return_counts=True
    )
    return matrix[firsts], copies


def to_lists(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    is_null: np.ndarray | None = None,
) -> pa.Array:
    """A column of lists that take ``lengths`` of the ``values`` in turn."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if is_null is None else pa.array(is_null)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of vectors."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_lengths(lists: Lists) -> np.ndarray:
    """The length of each list; 0 for a null one."""
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def element_rows(lists: Lists) -> np.ndarray:
    """For each element of a column of lists, the number of its row."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def chunk_slices(count: int, size: int) -> Iterator[slice]:
    """Slices that cover ``count`` items, ``size`` at a time but at least one."""
    size = max(size, 1)
    return (slice(start, start + size) for start in range(0, count, size))


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of matching rows. Equal rows give equal results, wherever they stand."""
    return np.einsum("ij,ij->i", left, right)


def squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Squared lengths of the rows."""
    return row_dots(matrix, matrix)


def map_row_pairs(
    measure: Callable,
    left: np.ndarray,
    right: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """A ``measure`` of matching rows for the given pairs of rows, without gathering all of those at once."""
    values = np.empty(len(left_rows))
    for part in chunk_slices(len(values), CACHE_BLOCK_ELEMENTS // left.shape[1]):
        values[part] = measure(
            left.take(left_rows[part], axis=0), right.take(right_rows[part], axis=0)
        )
    return values


def pair_dots(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Dot products of the given pairs of rows."""
    return map_row_pairs(row_dots, left, right, left_rows, right_rows)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Lengths of the rows as a divisor: a column, with infinity for a zero row, which so stays zero."""
    lengths = np.sqrt(squared_row_norms(matrix))
    return np.where(lengths > 0, lengths, np.inf)[:, None]


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows at unit length, in double precision; zero rows stay zero."""
    matrix = matrix.astype(np.float64, copy=False)
    return matrix / row_norms(matrix)


def select_float_dtype(*squared_lengths: np.ndarray) -> type:
    """32-bit floats, unless products of vectors of these lengths would overflow or vanish in them."""
    squares = np.concatenate(squared_lengths)
    return (
        np.float32
        if ((squares == 0) | ((squares > 1e-20) & (squares < 1e20))).all()
        else np.float64
    )


def sparse_flatnonzero(flags: np.ndarray) -> np.ndarray:
    """Like ``flatnonzero``, but several times faster where few flags are set, as it skips eight at a time."""
    packed = np.packbits(flags)
    filled = np.flatnonzero(packed != 0)
    byte_numbers, bits = np.divmod(
        np.flatnonzero(np.unpackbits(packed[filled]).view(bool)), 8
    )
    return 8 * filled[byte_numbers] + bits


def positions_in_runs(starts_run: np.ndarray) -> np.ndarray:
    """Each item's place in its run, from 0, given which items start a run."""
    numbers = np.arange(len(starts_run))
    return numbers - np.maximum.accumulate(np.where(starts_run, numbers, 0))


def rows_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct whole number in ``values``, with the rows that hold it."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order], prepend=np.inf))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix given by its entries: ``values`` at (``rows``, ``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def row_sums(self) -> np.ndarray:
        return np.bincount(self.rows, self.values, self.shape[0])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """The product with a dense matrix, in its precision. Rows with equally many entries are multiplied together."""
        entries = np.argsort(
            self.rows.astype(np.min_scalar_type(self.shape[0])), kind="stable"
        )
        lengths = np.bincount(self.rows, minlength=self.shape[0])
        starts = np.cumsum(lengths) - lengths
        columns = self.columns[entries]
        values = self.values[entries].astype(dense.dtype)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for length, rows in rows_by_value(lengths):
            for part in chunk_slices(
                len(rows), 2 * CACHE_BLOCK_ELEMENTS // max(length * dense.shape[1], 1)
            ):
                own = starts[rows[part], None] + np.arange(length)
                product[rows[part]] = (
                    values[own][:, None] @ dense.take(columns[own], axis=0)
                )[:, 0]
        return product
