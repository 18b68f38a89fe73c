"""PCA whitening of embeddings without materializing the covariance matrix.

The leading components are computed by Chebyshev-filtered subspace iteration (:mod:`nightcatch.llm.subspace`). Each
matrix product takes one pass over the stored vectors, in which every task sums ``X.T @ (X @ Q)`` over its centred rows.
No vectors are shuffled, and the driver only holds matrices with one row per dimension and a few dozen columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcatch.llm.arrays import to_padded_matrix
from nightcatch.llm.corpus import is_finite_vector, managed_intermediate_storage
from nightcatch.llm.subspace import leading_eigenpairs
from nightcatch.sources.storage import Storage
from nightcatch.sources.workspace import materialize

_VALUES_PER_BLOCK = 1 << 15
_NARROW_TYPES = ("i1", "<i2", "<f4", "<f8")
# Above this many partitions, partial sums are aggregated on the executors before being collected to the driver.
_SUMS_COLLECTED = 64


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        origin, offset: The mean, split into two terms to avoid precision loss when values share a large constant.
        components: Unit eigenvectors of the covariance matrix as columns, in descending order of ``variances``.
        explained: The explained variance ratio of each component.
        residual: The maximum norm of ``V u - e u`` over the components, relative to the largest variance.
        identity_error: The maximum absolute difference between the whitened covariance and the identity matrix,
            measured in a final pass.
        passes: The number of passes the eigensolver made over the vectors.
    """

    rows: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    residual: float
    identity_error: float
    passes: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Serialize the model losslessly to a new JSON file. Raises ``FileExistsError`` if the file already exists."""
        Storage(spark, path).create_text(
            path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a saved model, which applies the same transform to new rows as to its training rows."""
        fields = json.loads(Storage(spark, path).read_text(path))
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )


def fit(
    vectors: DataFrame,
    components: int,
    *,
    tolerance: float = 1e-13,
    start: WhiteningModel | None = None,
) -> WhiteningModel:
    """Fit the mean and leading ``components`` of the ``vector`` column, using the population covariance.

    Vectors that are null or contain a null or non-finite component are ignored, and shorter vectors are zero-padded.
    Duplicate rows are all counted. Zero-variance directions cannot be whitened, so input with few rows or dimensions
    yields fewer components, and empty input yields none. For equal variances, the orthogonal basis is arbitrary.

    Args:
        tolerance: Convergence threshold for the ``residual``.
        start: A model fitted on similar data, such as the previous day's, to warm-start from. This usually reaches
            the same ``tolerance`` in fewer passes, and keeps component signs consistent with that model.
    """
    with managed_intermediate_storage(vectors.sparkSession):
        valid_vectors = vectors.where(is_finite_vector("vector")).select("vector")
        metric_exprs = (
            "count(*)",
            "greatest(max(size(vector)), 1)",
            "coalesce(min(vector), array())",
        )
        num_rows, width, min_vector = valid_vectors.selectExpr(*metric_exprs).first()
        origin = np.pad(np.array(min_vector, float), (0, width - len(min_vector)))
        blocks = _VectorBlocks(
            materialize(_pack_blocks(valid_vectors, origin)), num_rows, width
        )
        offset = blocks.mean(lambda block: block.sum(axis=0), (width,))

        def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
            return blocks.mean(
                lambda block: block.T @ (block @ basis), basis.shape, offset
            )

        initial_basis = start and np.pad(start.components, [(0, width), (0, 0)])[:width]
        eigenpairs = leading_eigenpairs(
            multiply_by_covariance,
            width,
            components,
            tolerance,
            max(2 * components, 8),
            initial_basis,
        )
        projection = eigenpairs.vectors / np.sqrt(eigenpairs.values)
        num_components = len(eigenpairs.values)

        def compute_trace_and_whitened_gram(block: np.ndarray) -> np.ndarray:
            whitened = block @ projection
            return np.append(np.square(block).sum(), whitened.T @ whitened)

        trace, *covariance = blocks.mean(
            compute_trace_and_whitened_gram, (1 + num_components**2,), offset
        )
    identity_error = float(
        np.abs(covariance - np.eye(num_components).ravel()).max(initial=0)
    )
    explained = eigenpairs.values / (trace or 1)
    return WhiteningModel(
        num_rows,
        origin,
        offset,
        eigenpairs.vectors,
        eigenpairs.values,
        explained,
        eigenpairs.residual,
        identity_error,
        eigenpairs.passes,
    )


def whiten(model: WhiteningModel, vectors: DataFrame) -> DataFrame:
    """Add a ``whitened`` column: the centred ``vector`` projected onto the components and scaled to unit variance.

    The result is null if the vector is null, non-finite or has more dimensions than the model. Every row, including
    duplicates, is transformed in a single pass with no shuffle. Other columns are preserved, but an existing
    ``whitened`` column is overwritten.
    """
    origin = model.origin
    offset = model.offset
    projection = model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        whitened = (
            to_padded_matrix(column.fill_null([]), len(origin)) - origin - offset
        ) @ projection
        list_offsets = np.arange(len(column) + 1) * projection.shape[1]
        return pa.ListArray.from_arrays(
            list_offsets, whitened.ravel(), mask=column.is_null()
        )

    is_valid = is_finite_vector("vector") & (F.size("vector") <= len(origin))
    return vectors.withColumn("whitened", project(F.when(is_valid, F.col("vector"))))


def to_fixed_point(vector: str, scale: int, zero_point: int) -> Column:
    """Quantize each component to ``floor(scale * value) + zero_point``, returning null for a non-finite vector.

    A component that overflows 64 bits fails the job. Without this check, Spark's ``floor`` would silently clamp it to
    the 64-bit range and produce an incorrect covariance.
    """
    lower_bound = -(2**63) / scale
    upper_bound = (2**63 - zero_point) / scale

    def quantize(value: Column) -> Column:
        value = value.cast("double")
        overflow_error = F.raise_error(
            F.format_string(
                "The component %s does not fit 64 bits in fixed point.", value
            )
        )
        return F.when(
            (value >= lower_bound) & (value < upper_bound),
            F.floor(value * scale) + zero_point,
        ).otherwise(overflow_error)

    return F.when(is_finite_vector(vector), F.transform(vector, quantize))


def exact_sums(vectors: DataFrame) -> list[int]:
    """Return the exact per-dimension sums of an integer ``vector`` column. The sums may exceed 64 bits."""
    exploded = vectors.select(F.posexplode("vector").alias("dimension", "value"))
    sums = exploded.groupBy("dimension").agg(F.sum(F.col("value").cast("decimal(28)")))
    return [int(total) for _, total in sorted(sums.collect())]


def scaled_deviation(vector: str, rows: int, sums: Sequence[int]) -> Column:
    """Return the exact sum of ``(rows * x - sum) ** 2`` over an integer vector, or null on 64-bit overflow."""
    # Split each sum into an integer mean and a remainder, so that no intermediate value exceeds the result.
    means = F.lit([total // rows for total in sums]).cast("array<long>").alias("mean")
    remainders = (
        F.lit([total % rows for total in sums]).cast("array<long>").alias("remainder")
    )

    def add_squared_deviation(total: Column, element: Column) -> Column:
        centred = F.try_subtract(F.zeroifnull(element["value"]), element["mean"])
        deviation = F.try_subtract(
            F.try_multiply(centred, F.lit(rows)), element["remainder"]
        )
        return F.try_add(total, F.try_multiply(deviation, deviation))

    return F.aggregate(
        F.arrays_zip(F.col(vector).alias("value"), means, remainders),
        F.lit(0).cast("long"),
        add_squared_deviation,
    )


def _pack_blocks(vectors: DataFrame, origin: np.ndarray) -> DataFrame:
    """Subtract ``origin`` and pack the vectors into binary blocks of the narrowest lossless dtype for later passes."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifted = to_padded_matrix(batch["vector"], len(origin)) - origin
            with np.errstate(invalid="ignore", over="ignore"):
                dtype = next(
                    dtype
                    for dtype in _NARROW_TYPES
                    if np.array_equal(shifted.astype(dtype), shifted)
                )
            blocks = np.array_split(
                shifted.astype(dtype), 1 + shifted.size // _VALUES_PER_BLOCK
            )
            yield pa.record_batch(
                {
                    "kind": [dtype] * len(blocks),
                    "block": [block.tobytes() for block in blocks],
                }
            )

    return vectors.mapInArrow(pack_partition, "kind string, block binary")


@dataclass(frozen=True)
class _VectorBlocks:
    stored: DataFrame
    rows: int
    width: int

    def mean(
        self,
        total: Callable[[np.ndarray], np.ndarray],
        shape: tuple,
        centre: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Sum ``total(block - centre)`` over all blocks in a single pass and divide by the row count."""
        width = self.width
        num_elements = int(np.prod(shape))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                for dtype, block in zip(batch["kind"].to_pylist(), batch["block"]):
                    sums += total(
                        np.frombuffer(block.as_buffer(), dtype)
                        .reshape(-1, width)
                        .astype(float)
                        - centre
                    )
            yield pa.record_batch(
                {"cell": np.arange(num_elements), "total": sums.ravel()}
            )

        partial_sums = self.stored.mapInArrow(
            sum_partition, "cell bigint, total double"
        )
        if self.stored.rdd.getNumPartitions() > _SUMS_COLLECTED:
            partial_sums = partial_sums.groupBy("cell").sum("total")
        flat_idx, values = (
            column.to_numpy() for column in partial_sums.toArrow().columns
        )
        return np.bincount(flat_idx, values, num_elements).reshape(shape) / max(
            self.rows, 1
        )
