"""Hard negatives for training retrieval models: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole-number vectors by the method of the Four Russians. For every eight
dimensions an anchor has a table of the sums of all 256 subsets of its components. Candidates are stored as
bit-planes, so a byte of a plane is the subset of dimensions with that bit: looked up, shifted by the
plane's place and added over planes and tables, it gives the full score without a multiplication.

All anchors meet all rows in tiles of bounded size. Tiles return short ranked lists, which are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.columns import quoted
from ledgerstar.session import checkpoint_root

SCALE = 256  # a component x becomes floor(SCALE * x)
LARGEST = 1 << 20  # from here on scores might not fit into 64 bits
TILE_ROWS, TILE_ANCHORS, _ANCHORS_AT_ONCE = 4096, 512, 64


def pack_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """(rows, bits, groups) bytes of whole numbers in two's complement, highest bit first, eight dimensions a byte."""
    places = np.arange(bits - 1, -1, -1)[:, None]
    return np.packbits((values[:, None, :] >> places & 1).astype(np.uint8), axis=2, bitorder="little")


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers (rows, dimensions) of packed planes."""
    weights = 1 << np.arange(planes.shape[1] - 1, -1, -1, dtype=np.int64)
    weights[0] *= -1
    return np.einsum("rbd,b->rd", np.unpackbits(planes, axis=2, bitorder="little"), weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for every group of eight dimensions the sum of each subset of the components."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=anchors.dtype)
    for dimension in range(8):
        half = 1 << dimension
        sums[:, half:2 * half] = sums[:, :half] + groups[:, dimension, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors) inner products of the rows' ``planes`` with the ``anchors``' components."""
    bits = planes.shape[1]
    narrow = anchors.shape[1] << 2 * (bits - 1) < 1 << 31
    tables = subset_sums(anchors.astype(np.int32 if narrow else np.int64))
    found = np.zeros((len(planes), len(anchors)), dtype=tables.dtype)
    for at in range(0, len(planes), 256):  # so that sums stay in the processor's cache
        part, total = planes[at:at + 256], found[at:at + 256]
        for place in range(bits):
            total <<= 1
            for group, table in enumerate(tables):
                looked_up = table[part[:, place, group]]
                if place:
                    total += looked_up
                else:  # the highest bit of two's complement counts negative
                    total -= looked_up
    return found


class _Rows:
    """Rows of a tile in id order."""

    def __init__(self, table: pa.Table, bits: int):
        table = table.sort_by("id")
        self.table = table
        self.ids, self.labels = (table[c].to_numpy() for c in ("id", "label"))
        self.planes = np.frombuffer(b"".join(table["planes"].to_pylist()), dtype=np.uint8).reshape(len(table), bits, -1)


def _by_label(rows: _Rows, anchors: _Rows, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(places of anchors, places of rows, their scores) for anchors of one label and rows of the same or other labels."""
    for label in np.unique(anchors.labels):
        others = np.flatnonzero((rows.labels == label) == same)
        own = np.flatnonzero(anchors.labels == label)
        for at in range(0, len(own) if len(others) else 0, _ANCHORS_AT_ONCE):
            part = own[at:at + _ANCHORS_AT_ONCE]
            yield part, others, scores(unpack_planes(anchors.planes[part]), rows.planes[others])


def _ranked(found: np.ndarray, low: int, high: int) -> np.ndarray:
    """Places of the scores from ``low`` to ``high``, highest first, earlier places first among equals."""
    within = np.flatnonzero((found >= low) & (found <= high))
    return within[np.argsort(-found[within].astype(np.int64), kind="stable")]


def _tile_positives(rows: _Rows, anchors: _Rows, count: int) -> Iterator[tuple]:
    """(anchor, positive, score): an anchor's ``count`` best rows of its own label within a tile."""
    for part, others, found in _by_label(rows, anchors, True):
        for anchor, column in zip(anchors.ids[part].tolist(), np.ascontiguousarray(found.T)):
            # One more than asked for, as the anchor itself may be among them.
            least = np.partition(column, -count - 1)[-count - 1] if len(column) > count else column.min()
            best = [(anchor, int(rows.ids[others[i]]), int(column[i])) for i in _ranked(column, least, column.max())[:count + 1]]
            yield from [b for b in best if b[1] != anchor][:count]


def _tile_negatives(rows: _Rows, anchors: _Rows, count: int, percent: int) -> Iterator[tuple]:
    """(anchor, positive, its score, negative, its score): the ``count`` best rows of other labels within a tile
    that score at most as high as the positive and at least ``percent`` of it."""
    positives = anchors.table["positives"].to_pylist()
    for part, others, found in _by_label(rows, anchors, False):
        for place, column in zip(part.tolist(), np.ascontiguousarray(found.T)):
            limits = [(p["id"], p["score"], -(-p["score"] * percent // 100)) for p in positives[place] if p["score"] >= 0]
            if not limits:
                continue
            ranked = _ranked(column, min(low for *_, low in limits), max(high for _, high, _ in limits))
            falling = -column[ranked].astype(np.int64)
            for positive, high, low in limits:
                first, last = np.searchsorted(falling, -high, side="left"), np.searchsorted(falling, -low, side="right")
                for i in ranked[first:min(last, first + count)].tolist():
                    yield int(anchors.ids[place]), positive, high, int(rows.ids[others[i]]), int(column[i])


def _in_tiles(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, bits: int, schema: str,
              names: list[str], search: Callable[[_Rows, _Rows], Iterator[tuple]]) -> DataFrame:
    """What ``search`` yields for all anchors and rows: each side is dealt over its tiles by a hash of the id and copied
    to all tiles of the other side, so a task gets about TILE_ROWS rows and TILE_ANCHORS anchors at any size."""
    down, across = -(-n_rows // TILE_ROWS) or 1, -(-n_anchors // TILE_ANCHORS) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    copied = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("_down", dealt(down)).withColumn("_across", copied(across))
    # Both sides come from one table: aliases tell their columns apart.
    right = (anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
             .withColumn("_across", dealt(across)).withColumn("_down", copied(down)))
    types = pa.schema([(n, pa.int64()) for n in names])

    def tile(own: pa.Table, wanted: pa.Table) -> pa.Table:
        found = list(search(_Rows(own, bits), _Rows(wanted, bits))) if len(own) and len(wanted) else []
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [[]] * len(names), schema=types)

    return left.groupBy("_down", "_across").cogroup(right.groupBy("_down", "_across")).applyInArrow(tile, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its first ``positives`` other rows of the same label, the first ``negatives`` rows
    of other labels that score between ``percent`` of the positive's score and all of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Higher scores
    come first, smaller ids among equals. ``is_anchor`` is a condition on the table's columns. Rows take no part if
    id, label, vector or a component is null, or a component is not finite or not under 2**20. Of several rows with
    one id the one with the smallest label and vector counts. Components that a shorter vector lacks are zero.
    """
    checkpoint_root(vectors.sparkSession)
    vector = F.col(quoted(vector_col))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = (vectors.select(F.col(quoted(id_col)).cast("bigint").alias("id"), F.col(quoted(label_col)).cast("bigint").alias("label"),
                           F.when(usable, whole).alias("values"), is_anchor.alias("is_anchor"))
            .where("id is not null and label is not null and values is not null")
            .groupBy("id").agg(F.min(F.struct("label", "values", F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))).alias("r"))
            .select("id", "r.*").checkpoint())
    n_rows, n_anchors, size, most = rows.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("values")),
        F.max(F.greatest(F.array_max("values"), -F.array_min("values")))).first()
    bits, width = int(most or 0).bit_length() + 1, -(-max(size or 0, 1) // 8) * 8

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((len(batch), width), dtype=np.int64)
            lists = batch["values"]
            sizes = np.diff(lists.offsets.to_numpy())
            values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            packed = pa.array([row.tobytes() for row in pack_planes(values, bits)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["is_anchor"], packed],
                                             names=["id", "label", "is_anchor", "planes"])

    packed = rows.mapInArrow(pack, "id bigint, label bigint, is_anchor boolean, planes binary")
    candidates, anchors = packed.drop("is_anchor"), packed.where("is_anchor").drop("is_anchor")

    near = _in_tiles(candidates, anchors, n_rows, n_anchors, bits, "anchor_id bigint, id bigint, score bigint",
                     ["anchor_id", "id", "score"], lambda own, wanted: _tile_positives(own, wanted, positives))
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id"))
    chosen = (near.withColumn("_place", place).where(F.col("_place") <= positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _in_tiles(candidates, anchors.join(chosen, "id"), n_rows, n_anchors, bits, ", ".join(f"{n} bigint" for n in names), names,
                      lambda own, wanted: _tile_negatives(own, wanted, negatives, percent))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
