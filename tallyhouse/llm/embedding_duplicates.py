"""Exact near-duplicate clustering of embeddings, with an int8 dot product prefilter.

The distinct vectors of each label are hash-partitioned into blocks of bounded size, and each pair of blocks
forms a tile. A tile first receives only int8 codes and finds the candidate pairs that could reach the threshold
given the quantisation error. Only the candidates' full vectors are then shuffled to the tile and compared in
double precision. Each tile emits a link count and one edge per vector rather than every matching pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.classes import merge_roots, with_duplicate_classes
from tallyhouse.llm.frames import unused_column_name
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.plans.frames import skew_join, repartition_for_fanout
from tallyhouse.plans.scratch import materialize

# Maximum number of elements in a block of vectors, and in any array that a tile computes.
BLOCK_VALUES = 2**20

_TILE_KEYS = ["label", "width", "low", "high"]

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as `codes * scales`, with each vector's Euclidean quantisation error in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes, scales.astype(np.float32), errors.astype(np.float32))

    @classmethod
    def from_records(cls, records: list[bytes]) -> "Quantised":
        rows = np.frombuffer(b"".join(records), np.int8).reshape(len(records), -1)
        return cls(rows[:, 8:], *rows[:, :8].copy().view("<f4").T)

    def records(self) -> list[bytes]:
        """Serialise each vector as its scale, its error and one byte per component."""
        headers = (
            np.column_stack([self.scales, self.errors])
            .astype("<f4", order="C")
            .view(np.int8)
        )
        return [row.tobytes() for row in np.hstack([headers, self.codes])]

    def __getitem__(self, rows: slice) -> "Quantised":
        return Quantised(self.codes[rows], self.scales[rows], self.errors[rows])

    def cosine_ceilings(self, other: "Quantised") -> np.ndarray:
        """Return an upper bound on the true cosine similarity of every pair.

        For quantised vectors uq and vq with u = uq + a and v = vq + b,
        dot(u, v) = dot(uq, vq) + dot(a, v) + dot(uq, b), so the error is at most |a| + (1 + |a|) |b|.
        """
        # Use floats for their fast matmul kernels. Sums of int8 products stay exact if the float type is wide enough.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        upper_bounds = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        )
        upper_bounds *= np.outer(self.scales, other.scales)
        upper_bounds += np.outer(1 + self.errors, other.errors)
        upper_bounds += (
            self.errors[:, None] + 1e-5
        )  # The epsilon covers rounding error in these steps.
        return upper_bounds


def _to_matrix_and_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a rescaled float64 matrix, along with its row norms."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _quantise(vectors: pa.Array) -> pa.Array:
    """Normalise and quantise vectors of mixed lengths into the `Quantised.records` format."""
    widths = vectors.value_lengths().to_numpy()
    records = np.empty(len(vectors), object)
    for width in np.unique(widths):
        matrix, norms = _to_matrix_and_norms(vectors.filter(widths == width))
        records[widths == width] = np.array(
            Quantised.of(matrix / norms[:, None]).records(), object
        )
    return pa.array(records, pa.binary())


def _iter_candidate_pairs(tile: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    """Yield batches of candidate row index pairs across the tile's two blocks, or within its single block."""
    quantised = Quantised.from_records(tile["record"].to_pylist())
    blocks = tile["block"].to_numpy()
    low_end = np.searchsorted(blocks, tile["low"][0].as_py(), "right")
    high_start = np.searchsorted(blocks, tile["high"][0].as_py())
    batch_size = max(BLOCK_VALUES // len(tile), 1)
    for row_start in range(0, low_end, batch_size):
        col_start = max(row_start, high_start)
        bounds = quantised[
            row_start : min(row_start + batch_size, low_end)
        ].cosine_ceilings(quantised[col_start:])
        candidates = np.argwhere(bounds >= threshold) + (row_start, col_start)
        yield candidates[candidates[:, 0] < candidates[:, 1]]


def _prefilter_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows that appear in a candidate pair and therefore need their full vectors."""
    is_candidate = np.zeros(len(tile), bool)
    for candidates in _iter_candidate_pairs(tile, threshold):
        is_candidate[candidates] = True
    return tile.filter(is_candidate)


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify the tile's candidate pairs and return (node, n_links, root) for each linked vector."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors, norms = _to_matrix_and_norms(tile["vector"].combine_chunks())
    batch_size = max(BLOCK_VALUES // vectors.shape[1], 1)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for candidates in _iter_candidate_pairs(tile, threshold):
        for start in range(0, len(candidates), batch_size):
            left, right = candidates[start : start + batch_size].T
            linked = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[linked], right[linked]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            merge_roots(roots, left, right)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _find_similarity_links(
    nodes: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return one (node, n_links, root) row per node for each tile in which it has links."""

    def map_tiles(
        df: DataFrame,
        func: Callable[[pa.Table, float], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        tiles = repartition_for_fanout(df, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        sort_keys = [("block", "ascending"), ("node", "ascending")]
        return materialize(
            tiles.applyInArrow(
                lambda tile: func(tile.sort_by(sort_keys), threshold), schema
            )
        )

    quantised = nodes.select("node", "record", "content.label", "width")
    block_size = F.least(F.lit(block_vectors), F.ceil(BLOCK_VALUES / F.col("width")))
    block_counts = quantised.groupBy("label", "width").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    tiled = (
        skew_join(quantised, block_counts, ["label", "width"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )
    candidates = map_tiles(tiled, _prefilter_tile, tiled.schema).join(
        nodes.select("node", "copies", "content.vector"), "node"
    )
    return map_tiles(candidates, _link_tile, "node bigint, n_links bigint, root bigint")


def link_embeddings(
    df: DataFrame, threshold: float, block_vectors: int = 2048
) -> DataFrame:
    """Link (vec_id, embedding, label) rows that share a label and have a cosine similarity of at least `threshold`.

    Adds `n_links` (the number of other rows linked directly), `component_id` (the minimum id in the connected
    component) and `kept` (true for the row with that id). The search is exact. Its cost is quadratic in the number
    of distinct vectors per label, distributed over tiles of about `2 * block_vectors` vectors.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite component, are never
    linked. Vectors of different lengths are not compared. Identical vectors always link, including in duplicate rows.
    `component_id` is null only if every id in the component is null. Empty input produces empty output. Other
    columns are preserved unless they share a name with an output column.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine.")
    prepare_workers(df.sparkSession)
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    content = F.struct("label", F.col("embedding").alias("vector"))
    nodes = materialize(
        df.filter(is_valid)
        .groupBy(content.alias("content"))
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {
                "record": F.arrow_udf(_quantise, "binary")("content.vector"),
                "width": F.size("content.vector"),
            }
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = _find_similarity_links(nodes, threshold, block_vectors)

    join_key = unused_column_name(df, "content")
    class_col = unused_column_name(df, "class")
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    classes = (
        with_duplicate_classes(nodes, links.select("node", "root").toDF("a", "b"))
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .select(
            F.col("content").alias(join_key),
            F.struct(n_links, "class_id").alias(class_col),
        )
    )
    return (
        skew_join(df.withColumn(join_key, content), classes, join_key, "left")
        .withColumn("n_links", F.coalesce(F.col(class_col)["n_links"], F.lit(0)))
        .withColumn("component_id", F.coalesce(F.col(class_col)["class_id"], "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        .drop(join_key, class_col)
    )
