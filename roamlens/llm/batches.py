"""Helpers for running NumPy kernels over Arrow batches of complete texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

# Keep chunks small: a kernel's intermediate arrays are many times the size of its input.
CHUNK_BYTES = 1 << 18


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `CHUNK_BYTES`, never splitting an individual text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1),
        len(texts),
    ]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def map_texts(
    text: Column, kernel: Callable[[pa.Array], pa.Array], return_type: DataType | str
) -> Column:
    """Apply a kernel chunk by chunk. It must return one value per text; texts must be non-null."""

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_chunks(texts)])

    return apply_kernel(text)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace and return row indices and dictionary-encoded words, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    non_empty = pc.not_equal(words, "")
    return (
        row_indices.filter(non_empty).to_numpy(),
        words.filter(non_empty).dictionary_encode(),
    )


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists. The input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. For integers, sorting is much faster than NumPy's hash table."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
