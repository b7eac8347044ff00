"""Compress vectors to one byte per subvector using product quantization with exact integer arithmetic.

Components are scaled and floored, so each dimension has low cardinality. For each block of vectors, every dimension is
dictionary-encoded and its squared differences to all centroids are precomputed in a lookup table. The distances from
a subvector to all centroids then cost one gather and one addition per dimension. Vectors are never shuffled.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.support.frames import pack_passthrough_columns

_ROWS_PER_BLOCK = 4096
_MAX_LONG = 2**63 - 1
_VALID_VECTOR_SQL = (
    "size(vector) > 0 AND forall(vector, x -> coalesce(abs(x) < DOUBLE('inf'), false))"
)


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization settings.

    Each component x is quantized to floor(``scale`` * x). Vectors are split into ``n_parts`` subvectors, each with a
    codebook of ``n_entries`` centroids refined over ``n_passes`` k-means iterations.
    """

    scale: int = 256
    n_parts: int = 16
    n_entries: int = 64
    n_passes: int = 2

    def __post_init__(self):
        if min(self.scale, self.n_parts, self.n_entries) < 1 or self.n_entries > 256:
            raise ValueError(
                "The scale and the number of parts must be positive, and a part has 1 to 256 entries"
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Codebooks for ``width``-dimensional vectors. ``entries`` is an integer array indexed by (subspace, centroid, dimension)."""

    entries: np.ndarray
    width: int
    scale: int

    def sha256(self) -> str:
        """Return a digest of all centroids, used to check that two sets of codes share the same codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def parts_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Quantize vectors to integers and split them into subvectors, indexed by (row, subspace, dimension)."""
        n_subspaces, _, subspace_dim = self.entries.shape
        clip_limit = math.isqrt(_MAX_LONG // subspace_dim) // 2 / self.scale
        values = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(vectors), self.width)
        )
        quantized = np.floor(values.clip(-clip_limit, clip_limit) * self.scale).astype(
            np.int64
        )
        return np.pad(
            quantized, [(0, 0), (0, n_subspaces * subspace_dim - self.width)]
        ).reshape(-1, n_subspaces, subspace_dim)

    def nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and squared distance. Ties resolve to the lowest index."""
        codes = np.empty(subvectors.shape[:2], np.uint8)
        errors = np.empty(subvectors.shape[:2], np.int64)
        for subspace, centroids in enumerate(self.entries):
            distances = np.zeros((len(subvectors), len(centroids)), np.int64)
            for values, centroid_values in zip(subvectors[:, subspace].T, centroids.T):
                encoded = pc.dictionary_encode(values)
                distance_table = (
                    encoded.dictionary.to_numpy()[:, None] - centroid_values
                ) ** 2
                distances += distance_table[encoded.indices.to_numpy()]
            codes[:, subspace], errors[:, subspace] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return codes, errors


def fit_codebooks(
    embeddings: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Fit codebooks with k-means over all rows, seeded from the vectors with the smallest keys.

    Each iteration moves a centroid to the floored mean of its assigned subvectors; empty clusters keep their centroid.
    Training uses only the rows that ``encode_vectors`` accepts, including duplicates. When selecting seeds, null keys
    sort last and ties are broken by vector. The width is the most common vector length, preferring the larger on a tie.
    With fewer rows than ``n_entries`` there are fewer centroids, and empty input produces none.
    """
    valid_df = embeddings.select(
        F.col(key).alias("id"), F.col(vector).alias("vector")
    ).filter(_VALID_VECTOR_SQL)
    width_counts = valid_df.groupBy(F.size("vector").alias("width")).count()
    width = width_counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 0
    shape = settings.n_parts, 0, math.ceil(width / settings.n_parts)
    codebooks = Codebooks(np.zeros(shape, np.int64), width, settings.scale)
    if not width:
        return codebooks

    valid_df = valid_df.filter(F.size("vector") == width)
    seeds = valid_df.orderBy(F.asc_nulls_last("id"), "vector").take(settings.n_entries)
    codebooks = replace(
        codebooks,
        entries=codebooks.parts_of(pa.array([row.vector for row in seeds])).swapaxes(
            0, 1
        ),
    )
    for _ in range(settings.n_passes):
        codebooks = _refine_codebooks(codebooks, valid_df.select("vector"))
    return codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, *, vector: str = "embedding"
) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (squared quantization error in scaled integer units).

    Rows are dropped if the vector is null or empty, does not match the codebook width, or contains a null or non-finite
    value. Vectors that do not split evenly into subvectors are zero-padded. Components are clipped so that subvector
    distances fit in 64 bits (the limit is in the millions at typical settings); ``error`` is null if the total
    overflows. Rows are encoded independently, including duplicates. Other columns pass through unless they share a name
    with an output column. Empty input produces empty output.
    """

    def encode_block(block: pa.ListArray) -> pa.Array:
        codes, errors = codebooks.nearest(codebooks.parts_of(block))
        overflow_mask = (errors.cumsum(axis=1) < 0).any(axis=1)
        fields = [
            pa.array(map(bytes, codes), pa.binary()),
            pa.array(errors.sum(axis=1), mask=overflow_mask),
        ]
        return pa.StructArray.from_arrays(fields, ["code", "error"])

    def encode_batch(vectors):
        return pa.concat_arrays([encode_block(block) for block in _blocks(vectors)])

    packed_df = embeddings.select(
        pack_passthrough_columns(embeddings, "code", "error"),
        F.col(vector).alias("vector"),
    )
    valid_df = packed_df.filter(_VALID_VECTOR_SQL).filter(
        F.size("vector") == codebooks.width
    )
    result = F.arrow_udf(encode_batch, "code binary, error long").asNondeterministic()(
        "vector"
    )
    return valid_df.select("row", result.alias("result")).select("row.*", "result.*")


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from ``code`` using quantization bin midpoints. Runs without a Python worker."""

    def lookup_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substr(code, subspace + 1, F.lit(1))), 16, 10).cast("int")
        ]

    midpoints_json = json.dumps(((codebooks.entries + 0.5) / codebooks.scale).tolist())
    codebooks_col = F.from_json(F.lit(midpoints_json), "array<array<array<float>>>")
    return F.slice(
        F.flatten(F.transform(codebooks_col, lookup_centroid)), 1, codebooks.width
    )


def _refine_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration over all vectors. Each task emits at most one sum and count per centroid component."""
    partial_sums = vectors.mapInArrow(
        partial(_compute_partial_sums, codebooks), "cell long, total long, n long"
    )
    centroids = codebooks.entries.flatten()
    for cell, total, n in (
        partial_sums.groupBy("cell").agg(F.sum("total"), F.sum("n")).collect()
    ):
        centroids[cell] = total // n
    return replace(codebooks, entries=centroids.reshape(codebooks.entries.shape))


def _compute_partial_sums(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = np.arange(codebooks.entries.size).reshape(codebooks.entries.shape)
    totals = np.zeros(cells.size, np.int64)
    counts = np.zeros(cells.size, np.int64)
    for batch in batches:
        for subvectors in map(codebooks.parts_of, _blocks(batch["vector"])):
            assigned_cells = cells[
                np.arange(len(cells)), codebooks.nearest(subvectors)[0]
            ].ravel()
            np.add.at(totals, assigned_cells, subvectors.ravel())
            counts += np.bincount(assigned_cells, minlength=cells.size)
    yield pa.record_batch({"cell": cells.ravel(), "total": totals, "n": counts}).filter(
        counts > 0
    )


def _blocks(vectors: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        vectors[start : start + _ROWS_PER_BLOCK]
        for start in range(0, len(vectors), _ROWS_PER_BLOCK)
    )
