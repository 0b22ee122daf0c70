"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each hash table cuts the space into cells by a few random projections (normal,
so 2-stable) with a fixed cell width.  A query visits cells in the order of the
estimated chance that one of its true neighbours lies there, until that chance
adds up to the wanted success.  How near and how long its neighbours are is told by
its own nearest vectors in a sample, because both differ between queries where
vectors are clustered or of unequal length.  The candidates of all cells and tables are
ranked by their exact inner product.

Cells are dealt out in blocks of vectors and queries, and a block is worked on as
one matrix product, so that a crowded cell spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billframe.session import ensure_checkpoint_dir

#: About so many vectors are kept as a sample to calibrate on.
SAMPLE = 4096
#: Near sample vectors that stand for the neighbours of a query: looked at least, used at most.
_LEAST_NEAR, _MOST_NEAR = 4, 8
#: Cells on each side of the middle; the outermost take all that lies beyond.
_REACH = 3
_VECTORS_PER_BLOCK, _QUERIES_PER_BLOCK = 4096, 1024
_erf = np.vectorize(erf, otypes=[float])


@dataclass
class Tables:
    """Hash tables with ``planes`` of shape (tables, functions, dimensions) and ``shifts`` of (tables, functions)."""

    planes: np.ndarray
    shifts: np.ndarray
    width: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell number of each vector in each table."""
        slots = np.floor((np.einsum("nd,tfd->ntf", vectors, self.planes) + self.shifts) / self.width)
        slots = np.clip(slots, -_REACH, _REACH).astype(np.int64) + _REACH
        return slots @ (2 * _REACH + 1) ** np.arange(self.planes.shape[1])

    def chances(self, queries: np.ndarray, cosines: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """The estimated share of each query's neighbours that lies in each cell of each table.

        ``cosines`` and ``norms`` describe some typical neighbours of each query,
        one in each column.  Given the query's projection, that of a neighbour is
        normal around the part that it shares with the query.
        """
        along = np.einsum("nd,tfd->ntf", queries, self.planes) / np.linalg.norm(queries, axis=1)[:, None, None]
        edges = np.concatenate([[-np.inf], np.arange(1 - _REACH, _REACH + 1) * self.width, [np.inf]])
        total = 0
        for cosine, norm in zip(cosines.T[..., None, None], norms.T[..., None, None]):
            middle = along * cosine * norm + self.shifts
            spread = norm * np.sqrt(np.maximum(1 - cosine**2, 1e-6))
            below = (1 + _erf((edges - middle[..., None]) / (spread[..., None] * np.sqrt(2)))) / 2
            slot = np.diff(below, axis=-1)
            out = slot[:, :, 0]
            for f in range(1, slot.shape[2]):
                out = (slot[:, :, f, :, None] * out[:, :, None, :]).reshape(*out.shape[:2], -1)
            total = total + out / cosines.shape[1]
        return total


@dataclass
class Sample:
    """Some of the vectors, and how many of them are as near to a query as its neighbours are among all."""

    ids: np.ndarray
    vectors: np.ndarray
    near: int

    def neighbours(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and norms of typical neighbours of each query, taken from its own nearest in the sample."""
        norms = np.linalg.norm(self.vectors, axis=1)
        products = queries @ self.vectors.T
        products[ids[:, None] == self.ids] = -np.inf
        near = min(max(self.near, _LEAST_NEAR), max(len(self.ids) - 1, 1))
        places = np.unique(np.linspace(0, near - 1, _MOST_NEAR).round().astype(int))
        nearest = np.argsort(-products, axis=1, kind="stable")[:, places]
        own = np.linalg.norm(queries, axis=1)[:, None]
        cosines = (queries[:, None] * self.vectors[nearest]).sum(2) / (norms[nearest] * own)
        return np.clip(cosines, -1, 1), norms[nearest]


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that aren't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def calibrate(vectors: DataFrame, n: int, k: int, tables: int, functions: int, width: float, seed: int = 0) -> tuple[Tables, Sample] | None:
    """Draw hash functions and a bounded sample that tells how near neighbours are.  None without vectors."""
    place = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / float(1 << 30)
    rows = vectors.where(place * n < SAMPLE).select("id", "vector").orderBy("id").limit(2 * SAMPLE).toArrow()
    if not len(rows):
        return None
    sample = _matrix(rows["vector"].combine_chunks())
    norm = float(np.sqrt((sample**2).sum(1).mean()))
    draw = np.random.default_rng(seed)
    planes = draw.standard_normal((tables, functions, sample.shape[1]))
    shifts = draw.uniform(0, width * norm, (tables, functions)) - width * norm / 2
    # The same share of the sample as k is of all.
    return Tables(planes, shifts, width * norm), Sample(rows["id"].to_numpy(), sample, round(k * len(sample) / n))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, tables: int = 2, functions: int = 3, width: float = 1.5, success: float = 0.97
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Rows for which ``queries``
    is true are searched for among all others.  The score is the inner product
    in double precision, ties go to the smaller id.  ``success`` is the
    estimated chance of finding a neighbour; a query also goes on until it has
    seen ten times ``k`` vectors.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those of another length than most.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    length, n = (lengths.length, lengths.n) if lengths else (0, 0)
    rows = rows.where(F.size("vector") == length)
    calibrated = calibrate(rows, n, k, tables, functions, width)
    if calibrated is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing, sample = calibrated

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = hashing.cells(_matrix(batch.column(1)))
            at = np.repeat(np.arange(len(cells)), tables)
            columns = [pa.array(np.tile(np.arange(tables), len(cells))), pa.array(cells.reshape(-1)), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))]
            yield pa.RecordBatch.from_arrays(columns, names=["table", "cell", "id", "vector"])

    indexed = rows.select("id", "vector").mapInArrow(place, "table long, cell long, id long, vector array<double>")
    counted = indexed.groupBy("table", "cell").agg(F.count("*").alias("n")).collect()  # at most tables * 7 ** functions rows
    filled = np.zeros((tables, (2 * _REACH + 1) ** functions))
    for r in counted:
        filled[r.table, r.cell] = r.n
    wanted = 1 - (1 - success) ** (1 / tables)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            asked = _matrix(batch.column(1))
            chances = hashing.chances(asked, *sample.neighbours(batch.column(0).to_numpy(), asked))
            order = np.argsort(-chances, axis=-1, kind="stable")
            before = np.cumsum(np.take_along_axis(chances, order, -1), -1) - np.take_along_axis(chances, order, -1)
            rows_seen = np.take_along_axis(np.broadcast_to(filled, chances.shape), order, -1)
            seen = np.cumsum(rows_seen, -1) - rows_seen
            who, table, nth = np.nonzero(((before < wanted) | (seen < 10 * k)) & (rows_seen > 0))
            columns = [pa.array(table), pa.array(order[who, table, nth]), batch.column(0).take(pa.array(who)), batch.column(1).take(pa.array(who))]
            yield pa.RecordBatch.from_arrays(columns, names=["table", "cell", "id", "vector"])

    probes = rows.where("asks").select("id", "vector").mapInArrow(probe, "table long, cell long, id long, vector array<double>").checkpoint()
    # Every block of vectors of a cell meets every block of its queries.  There are few cells.
    sizes = indexed.groupBy("table", "cell").agg(F.ceil(F.count("*") / _VECTORS_PER_BLOCK).cast("int").alias("v_blocks"))
    sizes = sizes.join(probes.groupBy("table", "cell").agg(F.ceil(F.count("*") / _QUERIES_PER_BLOCK).cast("int").alias("q_blocks")), ["table", "cell"])
    sizes = F.broadcast(sizes)
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    keys = ["table", "cell", "v_block", "q_block"]
    left = indexed.join(sizes, ["table", "cell"]).select("table", "cell", own("v_blocks").alias("v_block"), each("q_blocks").alias("q_block"), "id", "vector", F.lit(False).alias("asks"))
    right = probes.join(sizes, ["table", "cell"]).select("table", "cell", each("v_blocks").alias("v_block"), own("q_blocks").alias("q_block"), "id", "vector", F.lit(True).alias("asks"))
    found = left.unionByName(right).groupBy(*keys).applyInArrow(_best_of_block(k), "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _best_of_block(k: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        ids = group["id"].to_numpy()
        vectors = _matrix(group["vector"].chunk(0))
        q, v, q_ids, v_ids = vectors[asks], vectors[~asks], ids[asks], ids[~asks]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for at in range(0, len(q), 256):
            products = q[at : at + 256] @ v.T
            products[q_ids[at : at + 256, None] == v_ids] = -np.inf
            # Matrix products round by position, so candidates near the limit are computed again in one way.
            limit = np.partition(products, -k, axis=1)[:, -k] if len(v) > k else np.full(len(products), -np.inf)
            for i, (row, least) in enumerate(zip(products, limit), at):
                near = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least))) & (row > -np.inf) if np.isfinite(least) else row > -np.inf)
                scores = (v[near] * q[i]).sum(1)
                best = np.lexsort((v_ids[near], -scores))[:k]
                out.append((np.full(len(best), q_ids[i]), v_ids[near[best]], scores[best]))
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": parts[0], "vec_id": parts[1], "score": parts[2]})

    return run


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
