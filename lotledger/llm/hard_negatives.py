"""Mining hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Every vector is rotated once and kept as its sign bits, with its alignment: how
much of the vector lies along those signs. An anchor's rotated vector is split
into bit planes, so that its product with the signs is a few popcounts. What
lies across the signs on both sides is bounded by Cauchy-Schwarz. That gives an
interval which surely holds the true score. Only rows whose interval reaches the
wanted scores are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.storage import stored
from lotledger.llm.vectors import matrix

#: Bit planes that an anchor is split into.
PLANES = 6
#: Anchors that one pass over the table compares, on average; they are sent to every task.
ANCHORS = 16_384
#: What an interval is widened by for rounding, as a share of the product of both lengths.
ROUNDING = 1e-9


@lru_cache(maxsize=4)
def _rotation(width: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]


def _rotated(x: np.ndarray) -> np.ndarray:
    """Rows with their places filled up to whole 64-bit words, rotated."""
    width = -(-x.shape[1] // 64) * 64
    return x.astype(np.float64) @ _rotation(width)[: x.shape[1]]


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (id, label, weights) with sign bits, ``along`` (the product with the unit vector of those signs) and ``across`` (the length of the rest)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _rotated(matrix(batch.column(2), width))
            along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            across = np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0))
            codes = [row.tobytes() for row in _words(turned > 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(along), pa.array(across)],
                                             names=["id", "label", "weights", "code", "along", "across"])

    return rows.mapInArrow(run, "id bigint, label bigint, weights array<bigint>, code binary, along double, across double")


class _Rows:
    """One batch of encoded rows, ordered by label and id."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        self.weights = matrix(batch.column(2), width)[order]
        self.codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(ids), -1)[order]
        self.along, self.across = batch.column(4).to_numpy()[order], batch.column(5).to_numpy()[order]
        self.length = np.hypot(self.along, self.across)

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, (label, label + 1)))


class Anchor:
    """An anchor's rotated vector in bit planes, and the best rows found for it so far."""

    def __init__(self, anchor_id: int, label: int, weights: np.ndarray, turned: np.ndarray):
        self.id, self.label, self.weights = anchor_id, label, weights
        self.low = turned.min()
        self.step = max((turned.max() - self.low) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.planes = _words(((levels >> np.arange(PLANES)[:, None]) & 1).astype(bool))
        self.level_sum, self.width = int(levels.sum()), len(turned)
        near = self.low + self.step * levels
        self.square, self.rest, self.length = near @ near, np.linalg.norm(turned - near), np.linalg.norm(turned)

    def interval(self, rows: _Rows, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each row."""
        codes = rows.codes[part]
        signed = -self.level_sum * np.ones(len(codes))  # sum of levels times signs
        for p, plane in enumerate(self.planes):
            signed += 2.0 ** (p + 1) * np.bitwise_count(codes & plane).sum(axis=1)
        signs = 2.0 * np.bitwise_count(codes).sum(axis=1) - self.width
        along = (self.low * signs + self.step * signed) / np.sqrt(self.width)
        middle = rows.along[part] * along
        reach = rows.across[part] * np.sqrt(np.maximum(self.square - along**2, 0)) + rows.length[part] * (self.rest + ROUNDING * self.length)
        return middle - reach, middle + reach


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` first rows by falling score, then id."""
    return np.lexsort((ids, -scores))[:k]


def _anchors(table: pa.Table, width: int) -> list[Anchor]:
    weights = matrix(table.column("weights").combine_chunks(), width)
    return [Anchor(*row) for row in zip(table.column("id").to_pylist(), table.column("label").to_pylist(), weights, _rotated(weights), strict=True)]


def _positives(anchors: pa.Table, width: int, k: int):
    """Task that finds each anchor's ``k`` first rows of its own label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _anchors(anchors, width)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for batch in batches:
            rows = _Rows(batch, width)
            for i, anchor in enumerate(wanted):
                part = rows.of_label(anchor.label)
                ids, scores = best[i]
                least, most = anchor.interval(rows, part)
                others = rows.ids[part] != anchor.id
                sure = np.concatenate((scores, least[others]))
                reached = others & (most >= np.partition(sure, -k)[-k]) if len(sure) >= k else others
                at = np.flatnonzero(reached) + part.start
                ids = np.concatenate((ids, rows.ids[at]))
                scores = np.concatenate((scores, rows.weights[at] @ anchor.weights))
                first = _first(ids, scores, k)
                best[i] = ids[first], scores[first]
        found = [(np.full(len(ids), a.id), ids, scores) for a, (ids, scores) in zip(wanted, best, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["anchor_id", "id", "score"])

    return run


def _negatives(anchors: pa.Table, width: int, k: int, percent: int):
    """Task that finds, for each anchor and positive score, the ``k`` first rows of other labels from ``percent`` of it up to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _anchors(anchors, width)
        tops = [[(top, -(-percent * top // 100)) for top in scores] for scores in anchors.column("tops").to_pylist()]
        none = np.zeros(0, np.int64)
        best = [[(none, none)] * len(t) for t in tops]
        for batch in batches:
            rows = _Rows(batch, width)
            for i, anchor in enumerate(wanted):
                least, most = anchor.interval(rows, slice(None))
                most[rows.of_label(anchor.label)] = -np.inf
                reached = np.zeros(len(most), bool)
                for (top, low), (_, scores) in zip(tops[i], best[i], strict=True):
                    reached |= (least <= top) & (most >= (scores[-1] if len(scores) == k else low))
                at = np.flatnonzero(reached)
                exact = rows.weights[at] @ anchor.weights
                for j, (top, low) in enumerate(tops[i]):
                    fits = (exact >= low) & (exact <= top)
                    ids = np.concatenate((best[i][j][0], rows.ids[at[fits]]))
                    scores = np.concatenate((best[i][j][1], exact[fits]))
                    first = _first(ids, scores, k)
                    best[i][j] = ids[first], scores[first]
        found = [(np.full(len(ids), a.id), np.full(len(ids), top), ids, scores)
                 for a, t, b in zip(wanted, tops, best, strict=True) for (top, _), (ids, scores) in zip(t, b, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                         names=["anchor_id", "positive_score", "id", "score"])

    return run


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``rows`` has ``id`` and ``label`` (long) and ``weights`` (array of long); ``is_anchor``
    picks the anchors among them. A row's score is its inner product with the
    anchor. Higher scores come first, equal ones by id. An anchor's positives are its
    first ``positives`` other rows of the same label. Its negatives for a positive
    are the first ``negatives`` rows of other labels that score from ``percent`` % of
    the positive's score up to all of it. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector take no part, a repeated id counts once
    (with its smallest vector), other columns are ignored, and a shorter vector is 0
    beyond its end. An anchor without positives, like an empty table, gives no row.

    The table is encoded and stored once. Anchors go to all tasks in groups of
    bounded size, and each group takes two passes over the stored codes. No
    candidate is shuffled; a task sends on only its first rows for each anchor.
    """
    spark = rows.sparkSession
    known = rows.filter("id is not null and label is not null and weights is not null").groupBy("id").agg(
        F.min(F.struct("weights", "label")).alias("row")).select("id", F.col("row.label").cast("long").alias("label"), "row.weights")
    known = stored(known, "labelled-vectors")
    width = max(1, known.agg(F.max(F.size("weights"))).first()[0] or 0)
    codes = stored(encode(known, width), "sign-codes")
    anchors = known.filter(is_anchor)
    groups = -(-anchors.count() // ANCHORS)
    group = F.pmod(F.xxhash64("id"), F.lit(max(1, groups)))
    out = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for g in range(groups):
        some = anchors.filter(group == g)
        held = some.toArrow()
        if not held.num_rows:
            continue
        by_score = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id")
        pairs = stored(codes.mapInArrow(_positives(held, width, positives), "anchor_id bigint, id bigint, score bigint")
                       .withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives)
                       .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        tops = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
        bands = some.join(tops, "id").toArrow()
        if not bands.num_rows:
            continue
        found = codes.mapInArrow(_negatives(bands, width, negatives, percent),
                                 "anchor_id bigint, positive_score bigint, id bigint, score bigint")
        by_score = Window.partitionBy("anchor_id", "positive_score").orderBy(F.col("score").desc(), "id")
        first = found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= negatives)
        out = out.unionByName(stored(pairs.join(first, ["anchor_id", "positive_score"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return out
