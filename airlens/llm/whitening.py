"""PCA whitening of embeddings along their leading principal components.

The covariance matrix is never materialised. Each pass over the vectors multiplies it by a narrow block: every task
centres its rows ``X``, computes ``X.T @ (X @ block)`` and emits one partial sum. Task and driver memory therefore
depend on the dimension, but not on the row count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    forall,
    lit,
    size,
    when,
)

from airlens.llm.columns import unique_column_name
from airlens.llm.jacobi_davidson import Eigenpairs, compute_leading_eigenpairs
from airlens.llm.workers import distribute_package, iter_slices, with_computed_columns
from airlens.session import written_out

# Maximum partial sums collected to the driver per pass. With more tasks, sums are pre-aggregated in this many groups.
COLLECTED_SUMS = 64


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``count`` distinct vectors.

    The mean is ``mean + mean_rest``, stored in two parts to preserve centring precision far from the origin. ``trace``
    is the total variance. ``identity_error`` is the maximum absolute difference between the covariance of the whitened
    vectors and the identity matrix, measured in a separate pass.
    """

    count: int
    mean: np.ndarray
    mean_rest: np.ndarray
    trace: float
    components: Eigenpairs
    identity_error: float

    @property
    def dimension(self) -> int:
        return len(self.mean)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(value / self.trace) for value in self.components.values]


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its entries are finite numbers. The result is never null."""
    return coalesce(
        forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf")),
        lit(False),
    )


def pad_vector(vector: Column, dimension: int) -> Column:
    """Right-pad the vector with zeros to length ``dimension``."""
    return concat(
        vector, array_repeat(lit(0).cast("tinyint"), dimension - size(vector))
    )


def prepare_training_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Materialise the valid vectors as a deduplicated ``vector`` column, zero-padded to the maximum length."""
    valid_df = rows.filter(is_valid_vector(column)).select(col(column).alias("vector"))
    dimension = valid_df.agg(coalesce(F.max(size("vector")), lit(0))).first()[0]
    return written_out(
        valid_df.select(pad_vector(col("vector"), dimension).alias("vector")).distinct()
    )


def fit_whitening(training_df: DataFrame, components: int = 4) -> WhiteningModel:
    """Fit the leading ``components`` on :func:`prepare_training_vectors` output, using the population covariance.

    Zero-variance directions cannot be whitened and are dropped, so rank-deficient data gives fewer components, and a
    single vector or empty input gives none. Components with equal eigenvalues form an arbitrary eigenspace basis.
    """
    distribute_package(training_df.sparkSession)
    count, dimension = training_df.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    if not dimension:
        empty = np.empty(0)
        return WhiteningModel(
            count, empty, empty, 0.0, Eigenpairs(empty, np.empty((0, 0)), empty), 0.0
        )

    num_partitions = training_df.rdd.getNumPartitions()

    def compute_mean(
        batch_fn: Callable[[np.ndarray], np.ndarray], width: int
    ) -> np.ndarray:
        return (
            _sum_batch_matrices(
                training_df,
                lambda vectors: batch_fn(_to_matrix(vectors, dimension)),
                num_partitions,
            ).reshape(-1, width)
            / count
        )

    (mean,) = compute_mean(lambda rows: rows.sum(axis=0)[:, None], 1).T
    mean_residual, mean_squares = compute_mean(
        lambda rows: np.column_stack(
            [((rows - mean) ** n).sum(axis=0) for n in (1, 2)]
        ),
        2,
    ).T

    def apply_covariance(block: np.ndarray) -> np.ndarray:
        def multiply_batch(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean - mean_residual
            return centred.T @ (centred @ block)

        return compute_mean(multiply_batch, block.shape[1])

    eigenpairs = compute_leading_eigenpairs(
        apply_covariance, dimension, min(components, count - 1)
    )
    rank = len(eigenpairs.values)
    projection = eigenpairs.vectors / np.sqrt(eigenpairs.values)

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        whitened = np.column_stack(
            [(rows - mean - mean_residual) @ projection, np.ones(len(rows))]
        )
        return whitened.T @ whitened

    moments = compute_mean(compute_moments, rank + 1)
    covariance = moments[:rank, :rank] - np.outer(
        moments[rank, :rank], moments[rank, :rank]
    )
    identity_error = np.abs(covariance - np.eye(rank)).max(initial=0.0)
    return WhiteningModel(
        count,
        mean,
        mean_residual,
        float((mean_squares - mean_residual**2).sum()),
        eigenpairs,
        float(identity_error),
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector's projection onto each component, in standard deviations.

    The result is null if the vector is null or contains a null, NaN or infinite entry. Vectors are zero-padded or
    truncated to the model's dimension. Rows are processed independently, so duplicates get identical results and empty
    input gives empty output. Other columns are preserved unless their names collide with the output column.
    """
    projection = model.components.vectors / np.sqrt(model.components.values)

    def project(vectors: pa.Array) -> list[pa.Array]:
        whitened = (
            _to_matrix(vectors, model.dimension) - model.mean - model.mean_rest
        ) @ projection
        offsets = np.arange(len(vectors) + 1) * projection.shape[1]
        return [
            pa.ListArray.from_arrays(offsets, whitened.ravel(), mask=vectors.is_null())
        ]

    valid_vector_col = unique_column_name(rows, "usable")
    prepared_df = rows.withColumn(
        valid_vector_col, when(is_valid_vector(column), col(column))
    )
    return with_computed_columns(
        prepared_df, valid_vector_col, project, "whitened array<double>"
    ).drop(valid_vector_col)


def _sum_batch_matrices(
    training_df: DataFrame,
    batch_fn: Callable[[pa.Array], np.ndarray],
    num_partitions: int,
) -> np.ndarray:
    """Apply ``batch_fn`` to each slice of vectors and return the flattened element-wise sum of the results."""

    def sum_to_batch(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if (first := next(matrices, None)) is not None:
            yield pa.record_batch({"cells": [sum(matrices, first).ravel()]})

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            batch_fn(chunk)
            for batch in batches
            for chunk in iter_slices(batch["vector"])
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            cells.values.to_numpy() for batch in batches for cells in batch["cells"]
        )

    partial_sums_df = training_df.mapInArrow(compute_partial_sum, "cells array<double>")
    if num_partitions > COLLECTED_SUMS:
        partial_sums_df = partial_sums_df.repartition(COLLECTED_SUMS).mapInArrow(
            merge_partial_sums, partial_sums_df.schema
        )
    return sum(cells.values.to_numpy() for cells in partial_sums_df.toArrow()["cells"])


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to ``dimension``."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == dimension).all():
        return flat_values.reshape(len(vectors), dimension)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    col_indices = (
        np.arange(len(flat_values)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    matrix = np.zeros((len(vectors), dimension))
    in_bounds = col_indices < dimension
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = flat_values[in_bounds]
    return matrix
