"""Groups of near-duplicate documents by Jaccard similarity of word shingles.

The global order of shingles is cut into fragments.  Each fragment sees its part
of every document's set and finds which of its shingles occur in more than one
set; these parts return to their documents and are summed there.  A document
whose shared shingles are too few for any link leaves the join at this point.  The
others meet along the rarest shingles that a linked pair must share, and the
overlaps of those that can meet are again counted fragment by fragment and summed
per pair, in blocks of bounded size that report connections instead of pairs.

Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from courtside.llm.tables import frequent, written
from courtside.llm.words import mixed, shingle_hashes, slices, word_hashes
from courtside.operators.graph import connected_components
from courtside.session import checkpoint_root

CHUNK = 500_000
FRAGMENT = 500_000
REPEATED = 8
FREQUENT = 200_000
BLOCK = 1024
BLOCK_SHINGLES = 1_000_000
COLUMNS = 2048


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Ids, distinct shingles and node of the documents of each batch.  The node
    is a hash of the whole set, 0 for an empty one."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        hashes, ends = shingle_hashes(*word_hashes(batch.column("text")), size)
        sets = [np.unique(hashes[low:high]) for low, high in zip(ends[:-1], ends[1:])]
        nodes = np.array([np.add.reduce(mixed(s)) + np.uint64(len(s)) if len(s) else 0 for s in sets], np.uint64)
        yield batch.column("doc_id"), sets, np.where(nodes == 0, nodes, mixed(nodes) | np.uint64(1))


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Distinct sets and their nodes, gathered until they hold ``CHUNK`` shingles."""
    held: dict[int, np.ndarray] = {}
    total = 0
    for _, sets, nodes in _sets(batches, size):
        for own, node in zip(sets, nodes.tolist()):
            if node and node not in held:
                held[node] = own
                total += len(own)
                if total >= CHUNK:
                    yield list(held.values()), np.array(list(held), np.uint64)
                    held, total = {}, 0
    if held:
        yield list(held.values()), np.array(list(held), np.uint64)


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and their lengths."""
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    return starts, np.diff(np.append(starts, len(ordered)))


def _documents(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, node`` of every document."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, nodes in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes.view(np.int64))],
                                             ["doc_id", "n_shingles", "node"])

    return documents.mapInArrow(described, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long")


def _repeated(documents: DataFrame, size: int) -> DataFrame:
    """Shingles that occur in several sets of one chunk, with that count.  A
    shingle that is frequent everywhere is found in every chunk."""
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, _ in _chunks(batches, size):
            ordered = np.sort(np.concatenate(sets))
            starts, counts = _runs(ordered)
            often = counts >= REPEATED
            yield pa.RecordBatch.from_arrays([pa.array(ordered[starts[often]].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    return documents.mapInArrow(repeats, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _level(counts: np.ndarray) -> np.ndarray:
    """The place of a shingle of this count in the global order: rare ones first."""
    return np.minimum(255, 1 + 4 * np.log2(np.maximum(1, counts))).astype(np.uint8)


SEGMENT = "fragment long, chunk long, owners binary, shingles binary, levels binary"


def _packed(shingles: np.ndarray) -> bytes:
    """The lower 48 bits of each shingle; its fragment tells the upper ones apart."""
    return shingles.astype("<u4").tobytes() + (shingles >> np.uint64(32)).astype("<u2").tobytes()


def _unpacked(data: bytes, fragment: int) -> np.ndarray:
    """The shingles of ``_packed`` with their fragment as the upper 16 bits."""
    n = len(data) // 6
    upper = np.frombuffer(data, "<u2", n, 4 * n).astype(np.uint64) | np.uint64((fragment & 0xFFFF) << 16)
    return np.frombuffer(data, "<u4", n) | upper << np.uint64(32)


def _steps(owners: np.ndarray) -> bytes:
    """Ascending owners as differences, which compress to almost nothing."""
    return np.diff(owners, prepend=np.uint32(0)).astype("<u4").tobytes()


def _owners(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.uint32)


def _shared_sets(documents: DataFrame, size: int, percent: int, fragments: int) -> DataFrame:
    """``node, n, shingles``: the sets of which enough shingles occur elsewhere,
    reduced to these shingles in global order.  Copies of a set may repeat."""
    common = frequent(written(_repeated(documents, size), "repeated-shingles"), FREQUENT).toPandas()
    often, counts = common["shingle"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy()
    order = np.argsort(often)
    shared = documents.sparkSession.sparkContext.broadcast((often[order], _level(counts[order])))
    # A chunk sends itself two rows under keys of its own: who its owners are, and their frequent shingles.
    about, known_ones = -1, -2

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value[0]
        part = TaskContext.get().partitionId()
        for number, (sets, nodes) in enumerate(_chunks(batches, size)):
            chunk = part * 1_000_000 + number
            sizes = np.array([len(s) for s in sets], np.uint64)
            owners = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes.astype(np.int64))
            shingles = np.concatenate(sets)
            at = np.searchsorted(often, shingles)
            known = np.append(often, np.uint64(0))[at] == shingles if len(often) else np.zeros(len(shingles), bool)
            rows = [(about, chunk, nodes.tobytes(), sizes.tobytes()),
                    (known_ones, chunk, _steps(owners[known]), at[known].astype("<u4").tobytes())]
            owners, shingles = owners[~known], shingles[~known]
            fragment = (shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
            order = np.argsort(fragment, kind="stable")
            bounds = np.searchsorted(fragment[order], np.arange(fragments + 1))
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                own = order[bounds[k]:bounds[k + 1]]
                rows.append((k, chunk, _steps(owners[own]), _packed(shingles[own])))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip([*zip(*rows), [b""] * len(rows)], arrow)],
                                             schema=arrow)

    arrow = pa.schema([("fragment", pa.int64()), ("chunk", pa.int64()), ("owners", pa.binary()), ("shingles", pa.binary()),
                       ("levels", pa.binary())])
    names = arrow.names

    def counted(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """Of each segment in a fragment, what occurs in another set as well."""
        if key[0] < 0:
            return frame
        parts = [_unpacked(s, key[0]) for s in frame["shingles"]]
        shingles = np.concatenate(parts)
        ends = np.cumsum([0] + [len(p) for p in parts])
        order = np.argsort(shingles, kind="stable")
        starts, counts = _runs(shingles[order])
        level = np.zeros(len(shingles), np.uint8)
        level[order] = np.repeat(np.where(counts > 1, _level(counts), 0), counts)
        rows = []
        for chunk, owners, own, low, high in zip(frame["chunk"], frame["owners"], parts, ends[:-1], ends[1:]):
            kept = level[low:high] > 0
            if kept.any():
                rows.append((key[0], chunk, _steps(_owners(owners)[kept]), _packed(own[kept]), level[low:high][kept].tobytes()))
        return pd.DataFrame(rows, columns=names)

    def gathered(frame: pd.DataFrame) -> pd.DataFrame:
        """The parts of a chunk's sets, summed; sets with enough shared shingles."""
        often, often_levels = shared.value
        told, known, rest = (frame[frame["fragment"] == about].iloc[0], frame[frame["fragment"] == known_ones].iloc[0],
                             frame[frame["fragment"] >= 0])
        nodes, sizes = np.frombuffer(told["owners"], np.int64), np.frombuffer(told["shingles"], np.int64)
        at = np.frombuffer(known["shingles"], "<u4")
        owners = np.concatenate([_owners(known["owners"]), *map(_owners, rest["owners"])])
        shingles = np.concatenate([often[at], *map(_unpacked, rest["shingles"], rest["fragment"])])
        levels = np.concatenate([often_levels[at], np.frombuffer(b"".join(rest["levels"]), np.uint8)])
        totals = np.bincount(owners, minlength=len(nodes))
        enough = 100 * totals >= percent * sizes
        kept = enough[owners]
        owners, shingles, levels = owners[kept], shingles[kept], levels[kept]
        order = np.lexsort((shingles, levels, owners))
        bounds = np.searchsorted(owners[order], np.arange(len(nodes) + 1))
        return pd.DataFrame([(nodes[i], sizes[i], shingles[order[bounds[i]:bounds[i + 1]]].tobytes())
                             for i in np.flatnonzero(enough)], columns=["node", "n", "shingles"])

    key = F.when(F.col("fragment") < 0, -1 - F.col("chunk")).otherwise(F.col("fragment")).alias("part")
    return (documents.mapInArrow(segments, SEGMENT).groupBy(key).applyInPandas(counted, SEGMENT)
            .groupBy("chunk").applyInPandas(gathered, "node long, n long, shingles binary"))


def _meeting_points(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, node``: the rarest shingles of each set, one of which any linked
    set must hold as well."""
    def prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [np.frombuffer(s, np.int64) for s in frame["shingles"]]
            most = [len(s) + (-percent * n // 100) + 1 for s, n in zip(own, frame["n"])]
            yield pd.DataFrame({"shingle": np.concatenate([s[:m] for s, m in zip(own, most)]) if own else [],
                                "node": np.repeat(frame["node"].to_numpy(), [min(len(s), m) for s, m in zip(own, most)])})

    return sets.mapInPandas(prefixes, "shingle long, node long")


def block_links(rows: pd.DataFrame, columns: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each set of ``rows`` links with each of ``columns``.  Overlaps are
    counted for one fragment of their shingles after another and summed."""
    parts = [np.frombuffer(s, np.uint64) for s in [*rows["shingles"], *columns["shingles"]]]
    which = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    values, place = np.unique(np.concatenate(parts), return_inverse=True)
    order = np.argsort(place, kind="stable")
    which, place = which[order], place[order]
    overlap = np.zeros((len(rows), len(columns)), np.float32)
    for low in range(0, len(values), COLUMNS):
        a, b = np.searchsorted(place, [low, low + COLUMNS])
        held = np.zeros((len(parts), min(COLUMNS, len(values) - low)), np.float32)
        held[which[a:b], place[a:b] - low] = 1
        overlap += held[:len(rows)] @ held[len(rows):].T
    union = rows["n"].to_numpy()[:, None] + columns["n"].to_numpy()[None, :] - overlap.astype(np.int64)
    return 100 * overlap.astype(np.int64) >= percent * union


def _connections(frame: pd.DataFrame, percent: int) -> list[tuple[int, int, int]]:
    """``node, label, links`` within one block: nodes connected by links have the
    label of the smallest; links count documents."""
    own = frame["side"].to_numpy()
    square = (own == 0).all()
    rows, columns = (frame, frame) if square else (frame[own == 1], frame[own == 2])
    linked = block_links(rows, columns, percent)
    if square:
        np.fill_diagonal(linked, False)
    a, b = rows["node"].to_numpy(), columns["node"].to_numpy()
    la, lb = a.copy(), b.copy()
    top = np.iinfo(np.int64).max
    while True:
        na = np.minimum(la, np.where(linked, lb[None, :], top).min(axis=1))
        nb = np.minimum(na if square else lb, np.where(linked, na[:, None], top).min(axis=0))
        na = nb if square else na
        if (na == la).all() and (nb == lb).all():
            break
        la, lb = na, nb
    found = list(zip(a.tolist(), la.tolist(), (linked @ columns["copies"].to_numpy()).tolist()))
    return found if square else found + list(zip(b.tolist(), lb.tolist(), (linked.T @ rows["copies"].to_numpy()).tolist()))


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, n_links, component_id``.

    Two documents link when their sets of distinct ``size``-word shingles have
    100 * intersection >= ``percent`` * union.  ``component_id`` is the smallest
    id reachable by links, ``n_links`` the number of documents linked directly.
    Texts of fewer words have one shingle, their whole sequence; null texts and
    texts without words have none and link with nothing.  Repeated rows link with
    one another."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    described = written(_documents(texts, size), "shingle-documents")
    nodes = described.where("n_shingles > 0").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least"), F.max("n_shingles").alias("size"))
    total = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    sets = written(_shared_sets(texts, size, percent, max(1, -(-total // FRAGMENT))), "shared-shingles")

    points = written(_meeting_points(sets, percent), "meeting-points")
    leads = points.groupBy("shingle").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last")
    may_meet = points.join(leads, "shingle").where("node != lead").select(F.col("node").alias("src"), F.col("lead").alias("dst"))
    groups = connected_components(may_meet, may_meet.select(F.explode(F.array("src", "dst")).alias("node")))
    groups = written(groups.join(nodes.select("node", "copies", "size"), "node"), "groups")
    needed = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    blocks = groups.groupBy("component").agg(F.ceil(needed).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high"),
        F.when(other == block, 0).when(block < other, 1).otherwise(2).alias("side")))
    bundles = int(groups.agg(F.coalesce(F.ceil(needed), F.lit(1))).first()[0])
    placed = (groups.join(blocks, "component").join(sets.dropDuplicates(["node"]), "node")
              .select("component", "node", "n", "copies", "shingles", "blocks", F.inline(others))
              .withColumn("bundle", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles)))
                          .otherwise(F.xxhash64("component", "low", "high"))))

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby(["component", "low", "high"], sort=False):
            own = group[group["side"] == 0] if (group["low"] == group["high"]).all() else group
            found += _connections(own, percent)
        return pd.DataFrame(found, columns=["node", "label", "links"])

    found = written(placed.groupBy("bundle").applyInPandas(linked, "node long, label long, links long"), "links")
    components = connected_components(found.select(F.col("node").alias("src"), F.col("label").alias("dst")), found.select("node"))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node")
    known = nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
