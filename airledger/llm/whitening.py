"""PCA whitening of embeddings: project onto the leading principal components and scale each to unit variance.

Each partition builds the spectrum (eigendecomposition) of its vectors with rank-one updates, and the
spectra are merged by tree aggregation. These updates accumulate rounding error, so a second pass applies
Rayleigh-Ritz refinement: tasks project the centred vectors onto the leading eigenvectors, and the small
covariance matrix of the projections is diagonalised. The input vectors are never shuffled.

A model retains its full spectrum, so it can be saved and later updated incrementally without the original vectors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.llm.batches import map_texts, lengths_to_offsets
from airledger.llm.spectra import Spectrum
from airledger.runtime import materialize, scratch, create_small_df

_SPECTRUM = "count long, spectrum binary"
_MODEL = f"{_SPECTRUM}, offset array<double>, components array<double>, variances array<double>, total double"
_MERGE_FAN_IN = 8
# Refinement can only rotate within its basis, so include a few more components than requested.
_EXTRA_COMPONENTS = 8
# Larger values risk overflow in sums of squares.
_MAX_ABS_VALUE = 1e100
_MACHINE_EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model, refined from ``spectrum``.

    ``components`` holds unit vectors as columns, ``variances`` their variances in descending order, and
    ``total`` the total variance. The mean is ``origin + offset``; subtracting it in two steps preserves
    precision for data far from zero.
    """

    spectrum: Spectrum
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def count(self) -> int:
        """The number of vectors that were fitted."""
        return self.spectrum.count

    @property
    def origin(self) -> np.ndarray:
        """The mean before refinement."""
        return self.spectrum.mean

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        arrays = [
            array.ravel().tolist()
            for array in (self.offset, self.components, self.variances)
        ]
        row = self.count, self.spectrum.to_bytes(), *arrays, self.total
        create_small_df(spark, [row], StructType.fromDDL(_MODEL)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``. The round trip is lossless."""
        count, spectrum, *arrays, total = (
            spark.read.schema(_MODEL).parquet(path).first()
        )
        offset, components, variances = map(np.array, arrays)
        components = components.reshape(len(offset), len(variances))
        return cls(
            Spectrum.from_bytes(count, len(offset), spectrum),
            offset,
            components,
            variances,
            total,
        )


def _as_double_array(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``dim`` finite, in-range entries, and those vectors as a matrix."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), dim)
    )
    in_range = (np.abs(matrix) <= _MAX_ABS_VALUE).all(axis=1)
    is_valid[is_valid] = in_range
    return is_valid, matrix[in_range]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dim: int, block_bytes: int
) -> Iterator[np.ndarray]:
    """Yield a partition's valid vectors as matrices of about ``block_bytes`` each."""
    buffer = []
    for batch in batches:
        if len(matrix := _filter_valid_vectors(batch[0], dim)[1]):
            buffer.append(matrix)
        if buffer and sum(matrix.nbytes for matrix in buffer) >= block_bytes:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _most_common_dimension(vectors: DataFrame) -> int:
    dim_counts = (
        vectors.groupBy(F.array_size(vectors[0]).alias("width"))
        .count()
        .filter(F.col("width") > 0)
    )
    return dim_counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 0


def _compute_spectrum(vectors: DataFrame, dim: int, block_bytes: int) -> Spectrum:
    """Compute the spectrum of all valid vectors. Only the final merged spectrum is collected to the driver."""

    def compute_partition_spectrum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(
            Spectrum.with_rows,
            _iter_blocks(batches, dim, block_bytes),
            Spectrum.empty(dim),
        )
        if spectrum.count:
            yield pa.record_batch(
                [[spectrum.count], [spectrum.to_bytes()]], ["count", "spectrum"]
            )

    def merge_spectra(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.sort_by("place").to_pylist()
        merged = reduce(
            Spectrum.merged,
            (Spectrum.from_bytes(row["count"], dim, row["spectrum"]) for row in rows),
        )
        return pa.table(
            [[merged.count], [merged.to_bytes()], [key[0].as_py()]],
            ["count", "spectrum", "place"],
        )

    with scratch(vectors.sparkSession):
        spectra = materialize(
            vectors.mapInArrow(compute_partition_spectrum, _SPECTRUM).withColumn(
                "place", F.spark_partition_id()
            )
        )
        if (max_index := spectra.agg(F.max("place")).first()[0]) is None:
            return Spectrum.empty(dim)
        while max_index:
            max_index //= _MERGE_FAN_IN
            # Spectra are small but expensive to merge, so repartition explicitly to stop Spark coalescing the tasks.
            groups = spectra.withColumn(
                "group", F.floor(F.col("place") / _MERGE_FAN_IN)
            )
            groups = groups.repartition(max_index + 1, "group").groupBy("group")
            spectra = groups.applyInArrow(merge_spectra, f"{_SPECTRUM}, place long")
        count, data, _ = spectra.first()
    return Spectrum.from_bytes(count, dim, data)


def _moment_sums_from_spectrum(
    spectrum: Spectrum, origin: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return what the vectors summarised by ``spectrum`` contribute to the sums in ``_compute_moments``."""
    mean_shift = spectrum.mean - origin
    directions = np.vstack(
        [
            (spectrum.vectors * np.sqrt(spectrum.values)).T,
            mean_shift * np.sqrt(spectrum.count),
        ]
    )
    projected = directions @ basis
    return np.r_[
        spectrum.count,
        np.square(directions).sum(),
        spectrum.count * mean_shift,
        (projected.T @ projected).ravel(),
    ]


def _compute_moments(
    vectors: DataFrame,
    origin: np.ndarray,
    basis: np.ndarray,
    previous_spectrum: Spectrum | None = None,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the mean offset from ``origin``, the covariance projected onto ``basis``, and the total variance.

    The statistics cover both ``vectors`` and the vectors summarised by ``previous_spectrum``.
    """
    dim, n_components = basis.shape

    def compute_partition_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + dim + n_components * n_components)
        for batch in batches:
            centred = _filter_valid_vectors(batch[0], dim)[1] - origin
            projected = centred @ basis
            products = projected.T @ projected
            sums += np.r_[
                len(centred),
                np.square(centred).sum(),
                centred.sum(axis=0),
                products.ravel(),
            ]
        if sums[0]:
            yield pa.record_batch([np.arange(len(sums)), sums], ["entry", "value"])

    entries = (
        vectors.mapInArrow(compute_partition_sums, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value"))
    )
    sums = _moment_sums_from_spectrum(
        previous_spectrum or Spectrum.empty(dim), origin, basis
    )
    if len(new_sums := entries.toArrow().sort_by("entry")[1].to_numpy()):
        sums += new_sums
    if not sums[0]:
        return np.zeros(dim), np.zeros((n_components, n_components)), 0.0
    _, (mean_squared_norm,), offset, products = np.split(
        sums / sums[0], [1, 2, 2 + dim]
    )
    return (
        offset,
        products.reshape(n_components, n_components)
        - np.outer(offset @ basis, offset @ basis),
        mean_squared_norm - offset @ offset,
    )


def fit(
    df: DataFrame,
    column: str = "embedding",
    components: int = 32,
    block_bytes: int = 2**25,
    earlier: Whitening | None = None,
) -> Whitening:
    """Fit the mean and up to ``components`` principal components of ``column``, using population variance.

    A vector is skipped if it is null or empty, has an entry that is null, non-finite or above 1e100 in
    magnitude, or does not have the most common dimension (ties go to the largest). Duplicate rows are all
    counted, and other columns are ignored. Zero-variance directions are dropped, so a single vector or an
    empty table yields no components. Components with equal variance form an arbitrary orthonormal basis,
    and each component's largest-magnitude entry is positive. Each task buffers about ``block_bytes`` of vectors.

    If an ``earlier`` model is given, it sets the dimension and the result covers both its vectors and the
    new ones. Its vectors are not re-read: its spectrum is used instead, including during refinement.
    """
    vectors = df.select(_as_double_array(column).alias("vector"))
    previous_spectrum = (
        earlier.spectrum
        if earlier and earlier.count
        else Spectrum.empty(_most_common_dimension(vectors))
    )
    dim = len(previous_spectrum.mean)
    spectrum = (
        previous_spectrum.merged(_compute_spectrum(vectors, dim, block_bytes))
        if dim
        else previous_spectrum
    )
    if not spectrum.count:
        return Whitening(spectrum, spectrum.mean, np.zeros((dim, 0)), np.zeros(0), 0.0)
    basis = spectrum.vectors[:, -(components + _EXTRA_COMPONENTS) :]
    offset, covariance, total_variance = _compute_moments(
        vectors, spectrum.mean, basis, previous_spectrum
    )
    variances, rotation = np.linalg.eigh(covariance)
    tolerance = dim * _MACHINE_EPSILON * (total_variance + offset @ offset)
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    axes = basis @ rotation[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(
        spectrum, offset, axes, variances[top_indices], float(total_variance)
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and ``whitened`` vector, which is null for vectors ``fit`` would skip."""
    origin = model.origin
    offset = model.offset
    matrix = model.components / np.sqrt(model.variances)

    def whiten_batch(vectors: pa.Array) -> list:
        is_valid, valid_vectors = _filter_valid_vectors(vectors, len(origin))
        offsets = pa.array(lengths_to_offsets(is_valid * matrix.shape[1]), pa.int32())
        whitened = (valid_vectors - origin - offset) @ matrix
        return [
            pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(~is_valid)
            )
        ]

    return map_texts(
        df, keep, [_as_double_array(column)], "whitened array<double>", whiten_batch
    )


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the ``whitened`` column's covariance and the identity matrix.

    On the training vectors this validates the fit; on new vectors it measures drift.
    """
    identity = np.eye(len(model.variances))
    _, covariance, _ = _compute_moments(
        whitened.select("whitened"), np.zeros(len(identity)), identity
    )
    return float(np.abs(covariance - identity).max(initial=0))
