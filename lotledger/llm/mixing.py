"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Within a source, each document has
an expected number of copies: its whole part is allocated for certain, and the
fraction is the document's inclusion probability in a sample. Pareto order
sampling ranks the documents by random odds divided by inclusion odds and takes
them in that order until the source's words are met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.storage import stored

#: Most copies of a document in the mix.
MOST_COPIES = 3
#: Ranks are cut into so many bins, again and again, to find where a source's sample ends.
BINS, LEVELS = 256, 4


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null or empty text."""
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), r"[\x20\x09-\x0D]+", "")),
                      F.lit(0)).cast("long")


def share_out(rows: DataFrame, total: Column, weight: str, most: str, out: str, by: list[str]) -> DataFrame:
    """Shares ``total`` among the rows of each group by ``weight``, none above its ``most``.

    What a capped row leaves is shared again by weight. With rows ordered by
    ``most / weight``, the share per unit of weight is the largest of
    (total - caps before) / (weights from here on): it rises while rows are
    capped and falls afterwards.
    """
    order = Window.partitionBy(*by).orderBy(F.col(most) / F.col(weight), weight, most)
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    unit = F.max("_unit").over(Window.partitionBy(*by))
    return (rows.withColumn("_unit", F.greatest((total - before) / rest, F.lit(0.0)))
            .withColumn(out, F.least(F.col(most).cast("double"), unit * F.col(weight))).drop("_unit"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from one row (source, source_size) per source.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating. One without
    words has its place in that order too, and a target of 0. Together
    they get as many words as all documents have, and none more than
    ``MOST_COPIES`` times its own.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sizes = sizes.withColumns({
        "weight": ((F.row_number().over(order) - 1) % 3 + 1).cast("double"),
        "most": (F.col("source_size") * MOST_COPIES).cast("double"),
        "total": F.sum("source_size").over(everything).cast("double"),
    })
    return share_out(sizes, F.col("total"), "weight", "most", "target", by=[]).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """Number of copies of each document in the mix.

    Returns one row per document row: id, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies`` (0 to ``MOST_COPIES``). Within a
    source, a document's expected copies grow with the logarithm of its size,
    so that long coherent texts are repeated before fragments are.

    The draw depends on id, size and seed alone, so reruns agree and repeated
    rows share one fate. A null text has size 0; documents without words get
    no copy. A null source is a source of its own. An empty table gives no row.

    Only ids, sources and sizes are stored and counted; texts are read once. The
    tables joined to the documents have one row per source and size class.
    """
    u = (F.pmod(F.xxhash64(id_col, "size", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    slim = stored(
        docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("u", u), "mix-sizes")
    classes = slim.groupBy("source", "size_class").agg(F.sum("size").alias("words"))
    classes = stored(classes, "mix-classes")
    targets = stored(source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size"))), "mix-targets")
    classes = classes.filter("words > 0")
    plan = classes.join(targets, classes.source.eqNullSafe(targets.source)).drop(targets.source)
    plan = plan.withColumns({"weight": F.col("words") * (F.col("size_class") + 1.0),
                             "most": F.col("words") * float(MOST_COPIES)})
    plan = share_out(plan, F.col("target"), "weight", "most", "aim", by=["source"])
    # Rounding must not turn a whole number of copies into a draw of nearly all documents.
    expected = F.round(F.col("aim") / F.col("words"), 9)
    plan = stored(plan.withColumn("sure", F.floor(expected).cast("int")).select(
        "source", "size_class", "sure", (expected - F.floor(expected)).alias("chance"),
        (F.col("target") - F.sum(F.floor(expected) * F.col("words")).over(Window.partitionBy("source"))).alias("open_words")),
        "mix-plan")

    # Random odds over inclusion odds, brought to 0..1 and then to whole numbers that keep the order.
    odds = F.col("u") / (1 - F.col("u")) / (F.col("chance") / (1 - F.col("chance")))
    drawn = slim.join(plan, slim.source.eqNullSafe(plan.source) & (slim.size_class == plan.size_class)).select(
        slim.source, "size", "open_words",
        F.when(F.col("chance") > 0, F.floor(odds / (1 + odds) * float(BINS**LEVELS - 1)).cast("long")).alias("rank"))
    ends = _sample_ends(drawn.filter("rank is not null and size > 0"))

    p, e, t = plan.alias("p"), ends.alias("e"), targets.alias("t")
    full = (slim.alias("d")
            .join(p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size_class") == F.col("p.size_class")), "left")
            .join(e, F.col("d.source").eqNullSafe(F.col("e.source")), "left")
            .join(t, F.col("d.source").eqNullSafe(F.col("t.source")), "left"))
    rank = F.floor(odds / (1 + odds) * float(BINS**LEVELS - 1)).cast("long")
    extra = F.when((F.col("chance") > 0) & (rank < F.col("end")), 1).otherwise(0)
    return full.select(
        F.col(f"d.{id_col}"), F.col("d.source").alias("source"), F.col("d.size").alias("size"),
        F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("d.size") > 0, F.coalesce("sure", F.lit(0)) + extra).otherwise(0).alias("copies"))


def _sample_ends(drawn: DataFrame) -> DataFrame:
    """Per source, the rank below which documents are taken to come nearest to its open words.

    Each level counts the words in ``BINS`` bins of the stretch where the sample
    ends, so no task sorts a source's documents.
    """
    ends = None
    for level in range(LEVELS):
        width = BINS ** (LEVELS - 1 - level)
        here = drawn.withColumn("from", F.lit(0).cast("long"))
        if ends is not None:
            e = ends.alias("e")
            here = (drawn.alias("r").join(e, F.col("r.source").eqNullSafe(F.col("e.source")))
                    .filter((F.col("rank") >= F.col("end")) & (F.col("rank") < F.col("end") + width * BINS))
                    .select("r.source", "size", F.col("left").alias("open_words"), "rank", F.col("end").alias("from")))
        bins = here.groupBy("source", "from", F.floor((F.col("rank") - F.col("from")) / width).alias("bin")).agg(
            F.sum("size").alias("words"), F.first("open_words").alias("open_words"))
        order = Window.partitionBy("source").orderBy("bin")
        bins = bins.withColumn("upto", F.sum("words").over(order))
        # The bin in which the open words are reached, or past all bins if they never are.
        fits = F.col("upto") <= F.col("open_words")
        ends_here = bins.groupBy("source").agg(
            F.first("from").alias("from"), F.first("open_words").alias("open_words"),
            F.min(F.when(~fits, F.struct("bin", (F.col("upto") - F.col("words")).alias("before"), "words"))).alias("crossing"),
            F.max("upto").alias("all_words"))
        last = level == LEVELS - 1
        nearer = (F.col("crossing.before") + F.col("crossing.words") - F.col("open_words")
                  < F.col("open_words") - F.col("crossing.before"))
        step = F.col("crossing.bin") + (F.when(nearer, 1).otherwise(0) if last else 0)
        found = ends_here.select(
            "source", (F.col("from") + F.coalesce(step, F.lit(BINS)) * width).cast("long").alias("end"),
            (F.col("open_words") - F.coalesce("crossing.before", "all_words")).alias("left"))
        if ends is not None:  # a source whose stretch is empty has ended before
            old = ends.alias("o")
            found = old.join(found.alias("n"), F.col("o.source").eqNullSafe(F.col("n.source")), "left").select(
                "o.source", F.coalesce("n.end", "o.end").alias("end"), F.coalesce("n.left", "o.left").alias("left"))
        ends = stored(found, "mix-ends")
    return ends


def repeat_copies(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as ``copies`` (id, copies) says, with its own columns.

    Rows that share an id, or have none, share the largest number given for it.
    """
    chosen = copies.filter("copies > 0").groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies"))
    return (docs.join(chosen, F.col(id_col).eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))
