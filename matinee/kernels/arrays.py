"""Conversions between Arrow and NumPy, and vectorized helpers for ragged arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa


class Columns(SimpleNamespace):
    """Named arrays of equal length. Indexing selects the same rows from each array."""

    def __getitem__(self, rows) -> "Columns":
        return Columns(**{name: values[rows] for name, values in vars(self).items()})

    @staticmethod
    def concat(parts: list["Columns"]) -> "Columns":
        """Concatenate ``parts`` row-wise."""
        return Columns(
            **{
                name: np.concatenate([vars(p)[name] for p in parts])
                for name in vars(parts[0])
            }
        )


def from_arrow(table: pa.Table) -> Columns:
    """Convert an Arrow table to NumPy columns. A column of equal-length lists becomes a 2D array."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            flat = column.combine_chunks().flatten().to_numpy()
            columns[name] = flat.reshape(len(column), len(flat) // max(len(column), 1))
        else:
            columns[name] = column.to_numpy()
    return Columns(**columns)


def to_arrow(columns: tuple, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays given in ``schema`` order. A 2D array becomes a list column."""
    arrays = []
    for values, target_type in zip(columns, schema.types, strict=True):
        if isinstance(values, pa.Array):
            arrays.append(values.cast(target_type))
        elif pa.types.is_list(target_type):
            arrays.append(
                pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
                    target_type
                )
            )
        else:
            arrays.append(pa.array(values, target_type))
    return pa.record_batch(arrays, schema=schema)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def positions(unique_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``unique_values``, or -1 if it is missing."""
    return pd.Index(unique_values).get_indexer(values)


def search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in ``sorted_keys``, and the indices at which they were found."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Sorting keys bit-packed with their index is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 62:
        return np.argsort(keys, kind="stable")
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def batch_ranges(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split the indices into consecutive ranges, each costing at most ``budget`` plus the cost of one element."""
    starts, _ = find_runs(start_offsets(costs) // budget)
    return pairwise([*starts.tolist(), len(costs)])


def group_identical_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the first row in each group of identical rows, and each row's group id."""
    group_ids = np.zeros(len(matrix), np.int64)
    for column in matrix.T:
        codes, unique_values = pd.factorize(column, use_na_sentinel=False)
        group_ids, unique_groups = pd.factorize(group_ids * len(unique_values) + codes)
        if len(unique_groups) == len(matrix):
            break
    return np.unique(group_ids, return_index=True)[1], group_ids


def rank_key(scores: np.ndarray) -> np.ndarray:
    """Return the sort key used for ranking: scores quantized to six decimal places."""
    return np.floor(scores * 1e6 + 0.5)


def top_k_per_row(
    rows, cols, scores, limits, key: Callable = rank_key
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top ``limits[row]`` candidates per row. Input must be grouped by row."""
    keys = key(scores)
    starts, lengths = find_runs(rows)
    # Split each row into k = limits[row] chunks. The smallest chunk maximum is a lower bound on the row's
    # k-th best key, so only candidates at or above it need sorting.
    n_chunks = np.minimum(lengths, limits[rows[starts]])
    chunk_ids = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_starts = starts.repeat(n_chunks) + chunk_ids * lengths.repeat(
        n_chunks
    ) // n_chunks.repeat(n_chunks)
    thresholds = np.minimum.reduceat(
        np.maximum.reduceat(keys, chunk_starts), start_offsets(n_chunks)
    )
    candidates = np.flatnonzero(keys >= thresholds.repeat(lengths))
    candidates = candidates[
        np.lexsort((cols[candidates], -keys[candidates], rows[candidates]))
    ]
    _, lengths = find_runs(rows[candidates])
    ranks = concat_ranges(np.ones_like(lengths), lengths)
    in_top_k = ranks <= limits[rows[candidates]]
    return candidates[in_top_k], ranks[in_top_k]
