"""Linking near-duplicate documents: an exact n-gram Jaccard join over prefixes.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. With every set in one common order, linked sets share an
n-gram within their prefixes. The order here is rarest first, so n-grams that
occur in one set only fill prefixes first and never need a partner.

1. Equal sets form one class; only distinct sets go on.
2. N-grams are counted over all classes. They travel packed by hash range, so a
   frequent n-gram adds one value per class and no key is hot.
3. Classes with identical prefixes and size are collapsed into one group.
4. Groups that share a prefix n-gram are paired, first each with the most central
   group of that n-gram, then only across what is not connected yet. Length and
   position bounds drop pairs that cannot reach the threshold. The rest are
   expanded to members and verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.components import connected_components
from lotledger.llm.storage import stored
from lotledger.llm.tokens import hash_tokens, mix, utf8_rows
from lotledger.operators.sizing import sized_broadcast

#: N-grams that one task counts at once.
COUNTED = 4_000_000
#: Most ids of dropped copies that are sent to every executor, about 100 MB; with more, the texts are shuffled to meet them.
SENT_IDS = 2_000_000

_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def ngram_set(text: np.ndarray | bytes, n: int) -> np.ndarray:
    """Ascending distinct 64-bit hashes of a text's word n-grams; a shorter text is one n-gram, an empty one none."""
    words = hash_tokens(text)[0]
    if not len(words):
        return words
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = grams * _FACTOR + words[i : len(words) - size + 1 + i]
    return np.unique(mix(grams))


def _set_key(grams: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams))))) if len(grams) else 0


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Places where a run of equal rows begins."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])))


def _sizes_and_keys(texts: pa.Array, n: int) -> list[pa.Array]:
    """Per text: the size of its n-gram set, and a 64-bit key that equal sets share."""
    sets = [(len(s), _set_key(s)) for s in (ngram_set(t, n) for t in utf8_rows(texts))]
    size, key = np.array(sets, dtype=object).reshape(-1, 2).T
    return [pa.array(size.astype(np.int64)), pa.array(key.astype(np.uint64).view(np.int64))]


def ngram_counts(docs: DataFrame, n: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, size of its n-gram set, and a 64-bit key that equal sets share."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_sizes_and_keys(batch.column(1), n)], names=[id_col, "size", "key"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, size bigint, key bigint")


def _packed(part: np.ndarray, keys: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """Values by (part, key) packed into one row per part: part, keys, how many values each has, and the values.

    Rows must come with those of one part together, and within it those of one key.
    """
    runs = _starts(part, keys)
    parts = np.append(runs[_starts(part[runs])], len(part))
    sizes = np.diff(np.append(runs, len(part))).astype(np.uint32)
    cuts = np.searchsorted(runs, parts)

    def rows(x: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([x[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())

    return [pa.array(part[parts[:-1]], pa.int32()), rows(keys[runs], cuts), rows(sizes, cuts), *(rows(v, parts) for v in values)]


def _unpacked(group: pa.Table, *names: str) -> tuple[np.ndarray, ...]:
    """Keys, then the named 64-bit or 32-bit values, of the packed rows of one part, with a key for every value."""
    def all_of(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)

    keys, sizes = all_of("keys", np.uint64), all_of("sizes", np.uint32)
    return keys, sizes, *(all_of(n, np.uint32 if n == "counts" else np.uint64) for n in names)


def _shared_ngrams(docs: DataFrame, n: int, ranges: int, text_col: str) -> DataFrame:
    """(key, grams, counts) of every distinct set: those of its n-grams that other sets have too, and in how many sets they are."""
    width = np.uint64((1 << 64) // ranges + 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(utf8_rows(batch.column(0)))
            for at in range(0, len(texts), 500):
                sets = {_set_key(s): s for s in (ngram_set(t, n) for t in texts[at : at + 500]) if len(s)}
                if not sets:
                    continue
                keys = np.repeat(np.fromiter(sets, np.uint64, len(sets)), [len(s) for s in sets.values()])
                grams = np.concatenate(list(sets.values()))
                part = (grams // width).astype(np.int32)
                order = np.argsort(part, kind="stable")
                yield pa.RecordBatch.from_arrays(_packed(part[order], keys[order], grams[order]), names=["part", "keys", "sizes", "grams"])

    def count(group: pa.Table) -> pa.Table:
        keys, sizes, grams = _unpacked(group, "grams")
        first = np.zeros(len(keys), bool)  # a set that several tasks sent counts once
        first[np.unique(keys, return_index=True)[1]] = True
        keys, grams = np.repeat(keys, sizes)[kept := np.repeat(first, sizes)], grams[kept]
        order = np.argsort(grams, kind="stable")
        keys, grams = keys[order], grams[order]
        times = np.diff(np.append(_starts(grams), len(grams)))
        times = np.repeat(times, times)
        keys, grams, times = keys[times > 1], grams[times > 1], times[times > 1].astype(np.uint32)
        part = (keys % np.uint64(ranges)).astype(np.int32)
        order = np.lexsort((keys, part))
        return pa.table(_packed(part[order], keys[order], grams[order], times[order]), names=["part", "keys", "sizes", "grams", "counts"])

    def gather(group: pa.Table) -> pa.Table:
        keys, sizes, grams, times = _unpacked(group, "grams", "counts")
        keys = np.repeat(keys, sizes)
        order = np.argsort(keys, kind="stable")
        keys, grams, times = keys[order], grams[order], times[order]
        at = _starts(keys)
        spans = list(zip(at, np.append(at[1:], len(keys)).astype(int), strict=True))
        return pa.table({"key": pa.array(keys[at].view(np.int64)), "grams": pa.array([grams[i:j].tobytes() for i, j in spans], pa.binary()),
                         "counts": pa.array([times[i:j].tobytes() for i, j in spans], pa.binary())})

    packed = "part int, keys binary, sizes binary, grams binary"
    parts = docs.select(text_col).mapInArrow(split, packed)
    shared = parts.groupBy("part").applyInArrow(count, f"{packed}, counts binary")
    return shared.groupBy("part").applyInArrow(gather, "key bigint, grams binary, counts binary")


def least_overlap(size: Column, other: Column, percent: int) -> Column:
    """Fewest common n-grams with which two sets of these sizes reach the similarity."""
    return F.ceil((size + other) * percent / F.lit(100.0 + percent) - 1e-9)


def _prefixes(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Per class: its shared n-grams and, rarest first, those in its prefix.

    ``grams`` are all shared n-grams in ascending order; ``prefix`` those of the
    first ``size - ceil(percent % of size) + 1`` places. ``alone`` n-grams
    occur in no other set and come before them.
    """
    profiles = shared.join(classes, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for grams, counts, size in zip(*(batch.column(c).to_pylist() for c in ("grams", "counts", "size")), strict=True):
                grams, counts = np.frombuffer(grams, np.uint64), np.frombuffer(counts, np.uint32)
                room = size + (-size * percent // 100) + 1 - (size - len(grams))
                order = np.lexsort((grams, counts))[: max(0, room)]
                rows.append((size - len(grams), grams[order].view(np.int64), np.sort(grams).tobytes()))
            alone, prefix, grams = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), batch.column("size"), pa.array(alone, pa.int64()),
                 pa.array(list(prefix), pa.list_(pa.int64())), pa.array(grams, pa.binary())],
                names=["class", "size", "alone", "prefix", "grams"])

    kind = classes.schema["class"].dataType.simpleString()
    return (profiles.select("class", "size", "grams", "counts")
            .mapInArrow(run, f"class {kind}, size bigint, alone bigint, prefix array<bigint>, grams binary")
            .filter(F.size("prefix") > 0))


def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b, strict=True)], dtype="int64")


def _verified(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among pairs of classes, by the overlap of their whole sets."""
    overlap = F.pandas_udf(_overlap, "bigint")
    one = profiles.select(F.col("class").alias("a"), F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    two = profiles.select(F.col("class").alias("b"), F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    found = pairs.join(one, "a").join(two, "b").select("a", "b", "size_a", "size_b", overlap("grams_a", "grams_b").alias("common"))
    return found.filter(100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def _reachable(x: str, y: str, percent: int) -> Column:
    """Whether two groups can reach the similarity if this n-gram is the first that they share in the common order."""
    size_x, size_y = F.col(f"{x}.size"), F.col(f"{y}.size")
    rest = F.least(size_x - F.col(f"{x}.place"), size_y - F.col(f"{y}.place"))
    return rest >= least_overlap(size_x, size_y, percent)


def link_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` % Jaccard similarity.

    Words are what ASCII white space separates, with A-Z in lower case. A
    document's set has its distinct ``n``-word sequences; a shorter text is one
    sequence. Returns id, ``n_ngrams`` (size of the set) and ``component``, the
    smallest id that links lead to, itself included. No link is lost: bounds
    only drop pairs that cannot reach the threshold.

    Documents without words, null texts included, have an empty set and stay
    alone. Repeated rows are kept and link with each other. Rows with a null id
    stay alone with a null component. An empty table gives no row.
    """
    counts = stored(ngram_counts(docs, n, id_col, text_col), "ngram-counts")
    filled = counts.filter((F.col("size") > 0) & F.col(id_col).isNotNull())
    classes = stored(filled.groupBy("key", "size").agg(F.min(id_col).alias("class")), "ngram-classes")
    found = _linked_classes(docs, classes, n, percent, text_col)
    return (counts.join(found, ["key", "size"], "left")
            .select(id_col, F.col("size").alias("n_ngrams"), F.when(F.col(id_col).isNotNull(), F.coalesce("component", F.col(id_col))).alias("component")))


def _linked_classes(docs: DataFrame, classes: DataFrame, n: int, percent: int, text_col: str) -> DataFrame:
    """Per distinct set (``key``, ``size``): the smallest ``class`` that links lead to. Sets with one class count as linked."""
    total = classes.agg(F.sum("size")).first()[0] or 0
    ranges = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // COUNTED))
    profiles = stored(_prefixes(_shared_ngrams(docs, n, ranges, text_col), classes, percent), "ngram-prefixes")

    # Classes with identical prefix and size are one group, named by its smallest class.
    same = ["size", "alone", "prefix"]
    groups = stored(profiles.groupBy(*same).agg(F.min("class").alias("group"), F.count("*").alias("members")), "ngram-groups")
    members = stored(profiles.select("class", *same).join(groups, same).select("group", "class", "members"), "ngram-members")
    postings = groups.select("group", "size", "alone", "members", F.posexplode("prefix").alias("at", "gram")).withColumn(
        "place", F.col("alone") + F.col("at")).drop("at")
    met = postings.groupBy("gram").agg(
        F.count("*").alias("n"), F.min_by("group", F.struct("alone", "group")).alias("hub"))
    postings = stored(postings.join(met.filter("n > 1"), "gram"), "ngram-postings")

    # Each group with the hub of each of its n-grams, and members of a group with its first.
    hubs = postings.filter("group = hub").alias("y")
    to_hubs = (postings.filter("group <> hub").alias("x").join(hubs, F.col("x.gram") == F.col("y.gram"))
               .filter(_reachable("x", "y", percent)).select(F.col("x.group").alias("a"), F.col("y.group").alias("b")))
    within = members.filter("class <> group").select(F.col("class").alias("a"), F.col("group").alias("b"))
    links = stored(_verified(to_hubs.unionByName(within).distinct(), profiles, percent), "ngram-links")
    joined = stored(connected_components(links), "ngram-components")

    # What is left: pairs of members in different components whose groups share an n-gram, or are one group.
    placed = stored(
        members.join(joined, members["class"] == joined.node, "left")
        .select("group", "class", "members", F.coalesce("component", "class").alias("component")), "ngram-placed")
    mixed = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    spread = postings.join(mixed, "group")
    torn = spread.groupBy("gram").agg(F.min("low").alias("l"), F.max("high").alias("h")).filter("l <> h").select("gram")
    spread = stored(spread.join(torn, "gram"), "ngram-torn")
    x, y = spread.alias("x"), spread.alias("y")
    across = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") < F.col("y.group"))
                     & ((F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high")))
                     & _reachable("x", "y", percent))
              .select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct())
    own = mixed.filter("low <> high").select(F.col("group").alias("g"), F.col("group").alias("h"))
    p, q = placed.alias("p"), placed.alias("q")
    rest = (across.unionByName(own).join(p, F.col("g") == F.col("p.group")).join(
        q, (F.col("h") == F.col("q.group")) & (F.col("p.component") != F.col("q.component")) & ((F.col("g") != F.col("h")) | (F.col("p.class") < F.col("q.class"))))
        .select(F.col("p.class").alias("a"), F.col("q.class").alias("b")))
    more = stored(_verified(rest, profiles, percent), "ngram-more-links")
    if not more.isEmpty():
        joined = stored(connected_components(links.unionByName(more)), "ngram-all-components")

    return classes.join(joined, classes["class"] == joined.node, "left").select(
        "key", "size", F.coalesce("component", "class").alias("component"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Columns stay as they are.

    Of rows that repeat both id and text, one stays. Where one id has several
    texts, only those that are copies go. Rows with a null id all stay.
    """
    counts = stored(ngram_counts(docs, n, id_col, text_col).filter(F.col(id_col).isNotNull()), "ngram-counts")
    # Every set is a class of its own here: two texts of one id are not linked by their id.
    classes = stored(counts.filter("size > 0").groupBy("key", "size").agg(F.min(id_col).alias("_first"))
                     .withColumn("class", F.monotonically_increasing_id()), "ngram-classes")
    found = stored(_linked_classes(docs, classes.drop("_first"), n, percent, text_col), "ngram-linked")
    found = found.join(classes.drop("class"), ["key", "size"])
    first = found.groupBy("component").agg(F.min("_first").alias("_kept"))
    found = found.join(first, "component").select("key", "size", "_kept")
    linked = stored(counts.join(found, ["key", "size"], "left").select(
        id_col, "size", "key", F.coalesce(F.col(id_col) != F.col("_kept"), F.lit(False)).alias("copy")), "ngram-rows")
    ids = stored(linked.groupBy(id_col).agg(F.count("*").alias("rows"), F.min("copy").alias("all"), F.max("copy").alias("any"))
                 .filter("any or rows > 1"), "ngram-copies")
    copies = ids.filter("all").select(id_col)
    kept = docs.join(sized_broadcast(copies, SENT_IDS, materialize=False), id_col, "left_anti").select(*docs.columns)
    repeated = ids.filter("not all").select(id_col, "any")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated.select(id_col), id_col, "left_semi")
    mixed = repeated.filter("any").select(id_col)
    if not mixed.isEmpty():  # the id does not tell which of these rows are copies, their sets do
        @F.arrow_udf("struct<size bigint, key bigint>")
        def set_of(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(_sizes_and_keys(texts, n), ["size", "key"])

        gone = linked.filter("copy").join(mixed, id_col, "left_semi").select(F.struct(
            F.col(id_col).alias("id"), F.struct("size", "key").alias("set")).alias("_row")).distinct()
        once = (once.withColumn("_row", F.struct(F.col(id_col).alias("id"), set_of(F.col(text_col)).alias("set")))
                .join(sized_broadcast(gone, SENT_IDS, materialize=False), "_row", "left_anti").drop("_row"))
    once = once.dropDuplicates([id_col, text_col])
    return kept.join(repeated.select(id_col), id_col, "left_anti").unionByName(once).select(*docs.columns)
