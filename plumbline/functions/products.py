"""Cross-product sums and QR factors, computed inside Spark tasks.

Sixteen columns have 136 pairwise products. One matrix multiplication per chunk of rows is several times faster
than one aggregate per product, and Spark then only has to merge a few rows per chunk.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

CHUNK_ROWS = 200_000
# The least-squares reduction holds about this many copies of its input, so its chunks are smaller by this factor.
_WORKING_COPIES = 10

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's count, means and centred sums per ordered column pair, over pairwise-complete rows."""
    counts, means, m2, comoments = reduce(
        _merge_moments,
        map(_compute_chunk_moments, _iter_chunks(batches)),
        np.zeros((4, 1, 1)),
    )
    a, b = np.nonzero(counts)
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "rows": counts[a, b].astype(np.int64),
            "mean_a": means[a, b],
            "mean_b": means[b, a],
            "spread_a": m2[a, b],
            "spread_b": m2[b, a],
            "joint": comoments[np.minimum(a, b), np.maximum(a, b)],
        }
    )


def cell_means_and_factor(
    batches: Iterator[pa.RecordBatch], numbers: Sequence[str], levels: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compute the means of each cell (combination of `levels`) and the R factor of the within-cell scatter.

    Results are per chunk and `model_no`. Input and output use the format described in `models.reduced_rows`; raw rows
    need no offset columns. Small chunks limit task memory, and a second reduction pass keeps the output small.
    """
    return _reduce_chunks(_reduce_chunks(batches, numbers, levels), numbers, levels)


def triangular_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the R factor of the QR decomposition of all rows in a partition."""
    r_factor = []
    for batch in batches:
        names = batch.schema.names
        r_factor = [
            np.linalg.qr(np.vstack([*r_factor, to_matrix(batch, names)]), mode="r")
        ]
    if r_factor:
        yield pa.record_batch(dict(zip(names, r_factor[0].T)))


def compute_r_factor(rows: DataFrame) -> np.ndarray:
    """Compute the R factor of a DataFrame of doubles by merging per-partition QR factors."""
    partition_factors_df = rows.mapInArrow(triangular_factor, rows.schema)
    return to_matrix(
        partition_factors_df.repartition(1)
        .mapInArrow(triangular_factor, rows.schema)
        .toArrow(),
        rows.columns,
    )


def packed_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of cells (`root`, `members` and `values`) into one binary row for fast reads."""
    for batch in batches:
        arrays = {
            "roots": batch["root"],
            "members": batch["members"].flatten(),
            "values": batch["values"].flatten(),
        }
        yield pa.record_batch(
            {name: [array.to_numpy().tobytes()] for name, array in arrays.items()}
        )


def unpack_cell_blocks(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, mean: np.ndarray
) -> Iterator[tuple]:
    """Deserialise cells, adding `root * (sum of member weights - mean)` to each cell's zero-padded stored values."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        roots = np.frombuffer(block["roots"])[:, None]
        level_indices = np.frombuffer(block["members"], np.int64).reshape(
            len(roots), -1
        )
        stored_values = np.frombuffer(block["values"]).reshape(len(roots), -1)
        values = roots * (weights[level_indices].sum(axis=1) - mean)
        values[:, : stored_values.shape[1]] += stored_values
        yield roots, level_indices, values


def compute_level_sums(
    blocks: Iterator[tuple], levels: int, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum `root * values` per level, then append the grand total and the sum of squared values.

    Output rows are indexed by `line`, and all-zero rows are omitted.
    """
    sums = np.zeros((levels + 2, len(names)))
    for roots, level_indices, values in blocks:
        np.add.at(sums, level_indices, (roots * values)[:, None])
        sums[levels:] += (roots * values).sum(axis=0), np.square(values).sum(axis=0)
    nonzero_indices = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch([nonzero_indices, *sums[nonzero_indices].T], ["line", *names])


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a 2-D NumPy array."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def median_element(values: pa.ChunkedArray) -> float:
    """Return the lower median. Centring on an observed value preserves precision and maps constants to exactly 0."""
    return pc.quantile(values, 0.5, interpolation="lower")[0].as_py() or 0.0


def _reduce_chunks(
    batches: Iterator[pa.RecordBatch], numbers: Sequence[str], levels: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    offset_cols = [f"{name}_offset" for name in numbers]
    for chunk in _iter_chunks(batches, _WORKING_COPIES):
        for model_no in pc.unique(chunk["model_no"]):
            model_rows = chunk.filter(pc.equal(chunk["model_no"], model_no))
            factor_rows, data_rows = (
                model_rows.filter(compare(model_rows["rows"], 0))
                for compare in (pc.equal, pc.greater)
            )
            first_indices, cell_ids = _group_by_levels(data_rows, levels)
            weights, values = data_rows["rows"].to_numpy(), to_matrix(
                data_rows, numbers
            )
            shifted = (
                values
                - values[first_indices][cell_ids]
                + (
                    to_matrix(data_rows, offset_cols)
                    if offset_cols[0] in model_rows.schema.names
                    else 0
                )
            )
            cell_counts = np.bincount(cell_ids, weights)
            means = (
                np.column_stack(
                    [np.bincount(cell_ids, weights * column) for column in shifted.T]
                )
                / cell_counts[:, None]
            )
            scatter = np.vstack(
                [
                    to_matrix(factor_rows, numbers),
                    (shifted - means[cell_ids]) * np.sqrt(weights)[:, None],
                ]
            )
            r_factor = np.linalg.qr(scatter, mode="r")

            matrix = np.block(
                [
                    [cell_counts[:, None], values[first_indices], means],
                    [np.pad(r_factor, [(0, 0), (1, len(numbers))])],
                ]
            )
            level_values = {
                name: [
                    *data_rows[name].take(first_indices).to_pylist(),
                    *[""] * len(r_factor),
                ]
                for name in levels
            }
            columns = level_values | dict(
                zip(["rows", *numbers, *offset_cols], matrix.T)
            )
            yield pa.record_batch(
                {"model_no": pa.repeat(model_no, len(matrix)), **columns}
            )


def _compute_chunk_moments(chunk: pa.Table) -> np.ndarray:
    counts, means, m2, comoments, is_imprecise = _compute_centred_sums(chunk)
    for a, b in np.argwhere(np.triu(is_imprecise | is_imprecise.T, 1)).tolist():
        _, *recomputed, _ = _compute_centred_sums(chunk.select([a, b]).drop_null())
        for matrix, pair_matrix in zip((means, m2, comoments), recomputed):
            matrix[a, b], matrix[b, a] = pair_matrix[0, 1], pair_matrix[1, 0]
    return np.stack([counts, means, m2, comoments])


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    counts = one[0] + other[0]
    delta = other[1] - one[1]
    mean_shift = delta * (other[0] / np.maximum(counts, 1))
    weighted_shift = one[0] * mean_shift
    return np.stack(
        [
            counts,
            one[1] + mean_shift,
            one[2] + other[2] + weighted_shift * delta,
            one[3] + other[3] + weighted_shift * delta.T,
        ]
    )


def _compute_centred_sums(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return pairwise counts, means, centred sums of squares (M2), co-moments and a precision-loss mask.

    Each column is shifted by its median before summing. Precision is lost only when the rows shared by a pair
    are tightly clustered far from that median.
    """
    values = np.column_stack([column.to_numpy() for column in table.columns])
    medians = np.array([median_element(column) for column in table.columns])
    finite_mask = np.isfinite(values).astype(float)
    shifted = np.nan_to_num(values - medians)
    counts = finite_mask.T @ finite_mask
    sums = shifted.T @ finite_mask
    sum_squares = (shifted**2).T @ finite_mask
    shifted_means = sums / np.maximum(counts, 1)
    m2 = sum_squares - sums * shifted_means
    comoments = shifted.T @ shifted - sums * shifted_means.T
    return (
        counts,
        shifted_means + medians[:, None],
        m2,
        comoments,
        m2 < 1e-4 * sum_squares,
    )


def _group_by_levels(
    rows: pa.Table, levels: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Group by `levels` and return the index of each group's first row and the group ID of each row."""
    first_indices = np.arange(min(len(rows), 1))
    group_ids = np.zeros(len(rows), np.int64)
    for name in levels:
        codes = rows[name].combine_chunks().dictionary_encode().indices.to_numpy()
        _, first_indices, group_ids = np.unique(
            group_ids * len(rows) + codes, return_index=True, return_inverse=True
        )
    return first_indices, group_ids


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], copies: int = 1
) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about `CHUNK_ROWS / copies` rows to bound memory usage."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count * copies >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
