"""Exact near-duplicate join of documents by the Jaccard similarity of word shingles.

The Jaccard distance is a metric, and the join works as a metric-space join:

1. Documents with equal shingle sets become one point.
2. A pair within the radius must share one of the first shingles of both, in any
   order that all documents agree on.  For each shingle, the point with the least
   id is the pivot.  So each point belongs to the regions of a few pivots, and
   points on a border are copied into every region that could hold a partner.
3. Each point has a profile: how many shingles it has of each of many classes.
   Profiles are never further apart than their sets.  Points whose profile is
   too far from all others in a region leave it before any text is moved.
4. Within a region, distances to the pivot rule out pairs by the triangle
   inequality.  Other pairs of points that aren't connected yet are compared
   exactly.  A region that is too large for one task keeps only those points that
   its pivot can't settle and is joined in pairs of blocks.
5. Links are joined up to components.

The common order puts shingles that many documents share last, so that frequent
passages don't draw unlike documents into one region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billframe.llm.words import mix, text_chunks, window_hashes
from billframe.llm.row_keys import with_row_keys
from billframe.session import ensure_checkpoint_dir

WIDTH = 5
#: Least similarity of linked documents, in percent.
SIMILARITY = 75
#: Points of a region that one task joins at once.
REGION_POINTS = 2048
_SLOT_BITS = 22
#: A shingle counts as frequent if one task sees it so often.
_FREQUENT = 16
#: Classes of shingles that a set's profile counts.
_CLASSES = 1024


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (from, to, shingles, borders): the distinct shingles of each text as sorted hashes.

    A text with fewer words than ``width`` is one shingle of all its words.
    """
    for lo, hi, texts in text_chunks(column, lower=True):
        words, first, n = texts.word_hashes(), texts.first, texts.n_words
        windows = window_hashes(words, width)
        sizes = np.maximum(n - width + 1, (n > 0).astype(np.int64))
        borders = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(first[:-1], sizes) + np.arange(borders[-1]) - np.repeat(borders[:-1], sizes)
        short = np.flatnonzero((n > 0) & (n < width))
        out = windows[np.minimum(at, len(windows) - 1)] if len(windows) else np.zeros(len(at), np.uint64)
        for i in short:
            out[borders[i]] = window_hashes(words[first[i] : first[i + 1]], int(n[i]))[0]
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            out[a:b].sort()
        new = np.ones(len(out), bool)
        new[1:] = out[1:] != out[:-1]
        new[borders[:-1][sizes > 0]] = True
        yield lo, hi, out[new], np.concatenate([[0], np.cumsum(new)])[borders]


def _point_ids(shingles: np.ndarray, borders: np.ndarray) -> pa.Array:
    """A 16-byte id of each set; null for the empty set."""
    halves = []
    for salt in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(salt)))])
        halves.append(mix(sums[borders[1:]] - sums[borders[:-1]] + np.diff(borders).astype(np.uint64)))
    ids = np.stack(halves, 1)
    empty = np.diff(borders) == 0
    return pa.array([None if e else i.tobytes() for i, e in zip(ids, empty)], pa.binary())


def frequent_slots(docs: DataFrame, most: int = 1 << 16) -> np.ndarray:
    """For each slot of a table of shingle hashes: 0, or the magnitude of how often its shingles occur.

    It only decides the order of shingles.  Which slots it knows changes how
    much work the join has, never its result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.int32)
        for batch in batches:
            for _, _, shingles, _ in shingle_sets(batch.column(0)):
                np.add.at(counts, (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), 1)
        found = np.flatnonzero(counts >= _FREQUENT)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found].astype(np.int64))], names=["slot", "n"])

    rows = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    top = rows.orderBy(F.desc("n"), "slot").limit(most).toPandas()
    table = np.zeros(1 << _SLOT_BITS, np.uint8)
    table[top["slot"].to_numpy(np.int64)] = np.log2(top["n"].to_numpy(float)).astype(np.uint8)
    return table


def _profiles(shingles: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The compressed profile of each set.  Counts stop at 255, which only brings profiles nearer to each other."""
    n = len(borders) - 1
    owner = np.repeat(np.arange(n), np.diff(borders))
    counts = np.bincount(owner * _CLASSES + (shingles % np.uint64(_CLASSES)).astype(np.int64), minlength=n * _CLASSES)
    pack = zstandard.ZstdCompressor().compress
    return pa.array([pack(row.tobytes()) for row in np.minimum(counts, 255).astype(np.uint8).reshape(n, _CLASSES)], pa.binary())


def may_link(sizes: np.ndarray, profiles: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """True for each set that could be similar enough to another one, going by sizes and profiles."""
    order = np.argsort(sizes, kind="stable")
    sizes, profiles = sizes[order], profiles[order].astype(np.int16)
    found = np.zeros(len(sizes), bool)
    ends = np.searchsorted(sizes, sizes * 100 // similarity, "right")
    for i in range(len(sizes)):
        others = np.arange(i + 1, ends[i])
        if found[i]:
            others = others[~found[others]]
        if len(others):
            apart = np.abs(profiles[others] - profiles[i]).sum(1, dtype=np.int64)
            near = others[(100 + similarity) * apart <= (100 - similarity) * (sizes[others] + sizes[i])]
            found[near] = True
            found[i] |= len(near) > 0
    out = np.empty(len(sizes), bool)
    out[order] = found
    return out


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``point`` (an id of the shingle set, null if empty) and ``profile`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, shingles, borders in shingle_sets(batch.column(1)):
                columns = [batch.column(0)[lo:hi], pa.array(np.diff(borders)), _point_ids(shingles, borders), _profiles(shingles, borders)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "point", "profile"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, point binary, profile binary")


def _first_shingles(docs: DataFrame, levels: np.ndarray, similarity: int) -> DataFrame:
    """(shingle, point) for the shingles of each set that a partner must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[bytes] = set()
            for _, _, shingles, borders in shingle_sets(batch.column(0)):
                ids = _point_ids(shingles, borders)
                level = levels[(shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)].astype(np.uint64)
                keys = (level << np.uint64(58)) | (shingles >> np.uint64(6))
                sizes = np.diff(borders)
                lengths = np.where(sizes > 0, sizes + (-similarity * sizes) // 100 + 1, 0)
                parts, counts = [], []
                for i, point in enumerate(ids.to_pylist()):
                    if point is None or point in seen:
                        counts.append(0)
                        continue
                    seen.add(point)
                    parts.append(np.sort(keys[borders[i] : borders[i + 1]])[: lengths[i]])
                    counts.append(len(parts[-1]))
                if parts:
                    owner = np.repeat(np.arange(len(counts)), counts)
                    columns = [pa.array(np.concatenate(parts).view(np.int64)), ids.take(pa.array(owner))]
                    yield pa.RecordBatch.from_arrays(columns, names=["shingle", "point"])

    return docs.select("text").mapInArrow(run, "shingle long, point binary")


def _pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle and point, pair each point with the first point of the same shingle."""
    last, pivot = None, b""
    for batch in batches:
        if not batch.num_rows:
            continue
        shingles = batch.column(0).to_numpy()
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[0] = shingles[0] != last
        place = np.maximum.accumulate(np.where(new, np.arange(len(shingles)), -1))
        points = batch.column(1)
        heads = pa.concat_arrays([points, pa.array([pivot], pa.binary())]).take(pa.array(np.where(place < 0, len(shingles), place)))
        pairs = pa.table({"pivot": heads, "point": points}).filter(pa.compute.not_equal(heads, points))
        last, pivot = shingles[-1], heads[-1].as_py()
        yield from pairs.group_by(["pivot", "point"]).aggregate([]).select(["pivot", "point"]).to_batches()


def join_region(ids: np.ndarray, column: pa.Array, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links between the given texts, as few as connect all that belong together.

    Compares each point with those that it isn't connected to yet, unless their
    sizes or their distances to the first point rule the pair out.
    """
    parts = [(s, b) for _, _, s, b in shingle_sets(column)]
    sizes = np.concatenate([np.diff(b) for _, b in parts])
    borders = np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
    mark = np.zeros(int(flat.max(initial=-1)) + 1, bool)
    component = np.arange(len(ids))
    radius = 1 - similarity / 100
    links, to_pivot = [], None
    for i in range(len(ids)):
        others = np.flatnonzero(component != component[i])
        others = others[(100 * np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i]))] if i else others
        if i:
            others = others[(others > i) & (np.abs(to_pivot[others] - to_pivot[i]) <= radius + 1e-9)]
        if not len(others) and i:
            continue
        mine = flat[borders[i] : borders[i + 1]]
        mark[mine] = True
        if len(others) > len(ids) // 4:
            hits = np.concatenate([[0], np.cumsum(mark[flat])])
            shared = hits[borders[others + 1]] - hits[borders[others]]
        else:
            shared = np.array([np.count_nonzero(mark[flat[borders[j] : borders[j + 1]]]) for j in others], np.int64)
        mark[mine] = False
        union = sizes[others] + sizes[i] - shared
        if to_pivot is None:
            to_pivot = np.zeros(len(ids))
            to_pivot[others] = 1 - shared / np.maximum(union, 1)
        for j in others[100 * shared >= similarity * union]:
            if component[j] != component[i]:
                links.append((int(ids[i]), int(ids[j])))
                component[component == component[j]] = component[i]
    return links


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed text, which halves what the regions have to shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            packed = pa.array([packer.compress((t.as_py() or "").encode()) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["doc_id", "packed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, packed binary")


def _in_order(group: pa.Table) -> tuple[pa.Table, pa.Array]:
    """The rows of a group, pivot first, and their texts."""
    group = group.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
    unpack = zstandard.ZstdDecompressor().decompress
    return group, pa.array([unpack(p.as_py()).decode() for p in group["packed"]], pa.string())


def _links(rows: DataFrame, keys: list[str], similarity: int) -> DataFrame:
    """Join each group of ``rows`` (``doc_id``, ``is_pivot`` and ``packed``) for itself."""

    def run(group: pa.Table) -> pa.Table:
        group, texts = _in_order(group)
        found = join_region(group["doc_id"].to_numpy(), texts, similarity)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return rows.select(*keys, "doc_id", "is_pivot", "packed").groupBy(*keys).applyInArrow(run, "a long, b long")


def _possible(rows: DataFrame, similarity: int) -> DataFrame:
    """The rows of each region (``pivot``, ``doc_id``, ``is_pivot``) that could have a partner in it."""

    def run(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        profiles = np.frombuffer(b"".join(unpack(p.as_py()) for p in group["profile"]), np.uint8).reshape(-1, _CLASSES)
        found = may_link(group["n_shingles"].to_numpy(), profiles, similarity)
        return group.select(["pivot", "doc_id", "is_pivot"]).filter(pa.array(found))

    schema = "pivot long, doc_id long, is_pivot boolean"
    return rows.select("pivot", "doc_id", "is_pivot", "n_shingles", "profile").groupBy("pivot").applyInArrow(run, schema)


def _unsettled(rows: DataFrame, similarity: int) -> DataFrame:
    """Compare the points of each block with the pivot in it: ``pivot``, ``doc_id`` and ``distance``."""

    def run(group: pa.Table) -> pa.Table:
        group, texts = _in_order(group)
        sets = [s[b[i] : b[i + 1]] for _, _, s, b in shingle_sets(texts) for i in range(len(b) - 1)]
        shared = np.array([np.isin(s, sets[0], assume_unique=True).sum() for s in sets])
        union = np.array([len(s) for s in sets]) + len(sets[0]) - shared
        out = {"pivot": group["pivot"], "doc_id": group["doc_id"], "distance": pa.array(1 - shared / union), "linked": pa.array(100 * shared >= similarity * union)}
        return pa.table(out).slice(1)

    return rows.select("pivot", "block", "doc_id", "is_pivot", "packed").groupBy("pivot", "block").applyInArrow(run, "pivot long, doc_id long, distance double, linked boolean")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node with a link.

    ``links`` holds pairs ``a`` and ``b``.  In each round every node keeps the
    least neighbour it knows, tells its other neighbours of it, and then skips
    to that neighbour's own choice.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct().checkpoint()
    while True:
        best = edges.groupBy("node").agg(F.min("root").alias("best"))
        others = edges.join(best, "node").where("root != best").select(F.greatest("root", "best").alias("node"), F.least("root", "best").alias("root"))
        further = best.select(F.col("node").alias("best"), F.col("best").alias("next"))
        skipped = best.join(further, "best", "left").select("node", F.coalesce("next", "best").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = skipped.unionByName(others.withColumn("moved", F.lit(True))).groupBy("node", "root").agg(F.max("moved").alias("moved")).checkpoint()
        edges = step.select("node", "root")
        if step.where("moved").isEmpty():
            break
    roots = edges.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return edges.select("node", F.col("root").alias("component")).unionByName(roots)


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, region_points: int = REGION_POINTS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked if their sets of word shingles have a Jaccard
    similarity of at least ``similarity`` percent.  ``component_id`` is the least
    ``doc_id`` that links lead to.  Documents without words, null texts included,
    are linked with nothing.  Expects integer ids, one row for each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = describe_sets(docs).checkpoint()
    points = described.where("point is not null").groupBy("point").agg(F.min("doc_id").alias("first_id"))
    shingles = _first_shingles(docs, frequent_slots(docs), similarity)
    sorted_shingles = shingles.repartition("shingle").sortWithinPartitions("shingle", "point")
    pairs = sorted_shingles.mapInArrow(_pivots, "pivot binary, point binary").distinct()
    ids = pairs.join(points, "point").select(F.col("pivot").alias("point"), F.col("first_id").alias("doc_id")).join(points, "point")
    cells = ids.select(F.col("first_id").alias("pivot"), "doc_id").checkpoint()
    sizes = cells.groupBy("pivot").agg(F.ceil(F.count("*") / region_points).cast("int").alias("blocks"))
    # The pivot is in every block of its region, the other points in one.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = cells.join(sizes, "pivot").select("pivot", "doc_id", "blocks", block.alias("block"), F.lit(False).alias("is_pivot"))
    pivots = sizes.select("pivot", F.col("pivot").alias("doc_id"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("is_pivot"))
    placed = members.unionByName(pivots)
    profiles = described.select("doc_id", "n_shingles", "profile")
    possible = _possible(placed.where("blocks = 1").join(profiles, "doc_id"), similarity).checkpoint()
    large = placed.where("blocks > 1")
    needed = possible.select("doc_id").unionByName(large.select("doc_id")).distinct()
    texts = _packed(docs).join(needed, "doc_id")
    links = _links(possible.join(texts, "doc_id"), ["pivot"], similarity)
    if not large.isEmpty():
        links = links.unionByName(_large_regions(large.join(texts, "doc_id"), texts, similarity, region_points))
    components = connected_components(links)
    copies = described.drop("profile").join(points, "point", "left")
    found = copies.join(components, F.col("first_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def _large_regions(rows: DataFrame, texts: DataFrame, similarity: int, region_points: int) -> DataFrame:
    """Links of regions that take several tasks.

    Points within the radius of the pivot are linked to it.  A point outside can
    only be linked to points that are at most the radius nearer to the pivot, so
    points nearer than that need no further look.
    """
    distances = _unsettled(rows, similarity).checkpoint()
    near = distances.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    edge = distances.where("not linked").groupBy("pivot").agg((F.min("distance") - (1 - similarity / 100) - 1e-9).alias("edge"))
    left = distances.join(edge, "pivot").where("distance >= edge").select("pivot", "doc_id")
    sizes = left.groupBy("pivot").agg(F.ceil(2 * F.count("*") / region_points).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = left.join(sizes, "pivot").select("pivot", "doc_id", own.alias("own"), other.alias("other"))
    dealt = dealt.select("pivot", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.lit(False).alias("is_pivot"))
    return near.unionByName(_links(dealt.join(texts, "doc_id"), ["pivot", "low", "high"], similarity))


def keep_one_of_each(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The row with the least id of each group of near duplicates, all columns unchanged.

    Ids can be missing or repeated: every row counts as a document, and a row
    without id stays only if no row of its group has one.
    """
    stored, row = with_row_keys(docs)
    groups = near_duplicates(stored.select(F.col(row).alias("doc_id"), "text"), similarity).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(row).alias("row")))
    kept = stored.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return stored.join(kept, row, "left_semi").select(*docs.columns)


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the groups of near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
