"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.storage import stored

#: Bytes of sampled texts that a fit takes in at most. Texts are taken whole or not at all.
FIT_BYTES = 256 << 20


def fold(id_col: Column, n: int) -> Column:
    """Fold 0 to n-1 of a row: the CRC-32 of its id as text, modulo n."""
    return F.crc32(id_col.cast("string").cast("binary")) % n


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[list[bytes], np.ndarray]:
    """Whole texts and 0/1 labels of at most ``limit`` labelled documents, drawn evenly by a hash of the id.

    The ids drawn have a fixed bound, so they are broadcast. An id with several
    texts gives one of them, chosen by hash. Where very long texts exceed
    ``FIT_BYTES`` together, fewer documents are drawn.
    """
    order = F.xxhash64(id_col)
    drawn = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
             .orderBy(order, id_col).limit(limit))
    rows = stored(docs.filter(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(drawn), id_col)
                  .groupBy(id_col, "_label").agg(F.min_by("_text", F.xxhash64("_text")).alias("_text"))
                  .withColumns({"_order": order, "_bytes": F.octet_length("_text")}), "labelled-texts")
    sizes = rows.select("_order", "_bytes").toArrow().sort_by("_order")
    held = int(np.searchsorted(np.cumsum(sizes.column("_bytes").to_numpy()), FIT_BYTES, "right"))
    if held < len(sizes):
        rows = rows.filter(F.col("_order") < sizes.column("_order")[held].as_py())
    table = rows.select(id_col, "_text", "_label").toArrow().sort_by(id_col)
    return [t.encode() for t in table.column("_text").to_pylist()], table.column("_label").to_numpy().astype(np.float64)
