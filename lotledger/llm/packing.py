"""Packing documents into training sequences of a fixed length, in order.

A task reads its part of the table as one stream of tokens. Candidate cuts are
the ends of documents and sentences. A dynamic program chooses among them so
that padding plus a penalty for every cut inside a document is smallest. The
cost of a sequence from cut j to cut i is ``length - (at[i] - at[j])`` plus
the penalty of i, so the best j within reach is a minimum over a sliding
window, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Tokens planned at once by one task.
PLAN_TOKENS = 1 << 19
#: What a cut costs, in tokens of padding: at a sentence's end within a document, and within a sentence.
SENTENCE_CUT, HARD_CUT = 4.0, 64.0
#: Bytes of text whose new words are encoded together.
GROUP_BYTES = 2 << 20
#: Distinct parts of words in a generation; a task keeps the ids of the present one and the one before.
WORD_CACHE = 300_000


#: A word that ends in ASCII marks after a letter or digit; the vocabulary's split pattern parts the two.
_MARKED = r"(?s)^(?P<stem>.*[0-9a-z])(?P<marks>[[:punct:]]+)$"


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, with the words it knows."""
    return WordEncoder(path)


class WordEncoder:
    """Token ids of whole texts, from the ids of their words.

    The vocabulary's own split pattern never joins characters across white
    space, so a text's ids are those of its white-space separated pieces in a
    row. Each distinct piece is encoded once, in lower case like the vocabulary.
    Pieces that hold a special token, written exactly so, stay as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "$^"
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a null counts as an empty text.

        Arrow finds the distinct words and puts their ids in the order of the texts, so Python sees each word once.
        """
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        places = split.flatten().dictionary_encode()
        words = places.dictionary
        # A piece with a special token keeps its case, between spaces that tell it from others.
        words = pc.if_else(pc.match_substring_regex(words, self.special),
                           pc.binary_join_element_wise("", words, "", " "), pc.ascii_lower(words))
        found = pc.extract_regex(words, _MARKED)
        stems, marks = (pc.struct_field(found, name) for name in ("stem", "marks"))
        parts = pa.concat_arrays([pc.coalesce(stems, words), marks.fill_null("")]).dictionary_encode()
        known = self._known_ids(parts.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
        part_ids = pa.array(known, pa.large_binary()).take(parts.indices)
        word_ids = pc.binary_join_element_wise(part_ids[:len(words)], part_ids[len(words):], pa.scalar(b"", pa.large_binary()))
        ids = word_ids.take(places.indices)
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(ids).to_numpy()))) // 4
        data = np.frombuffer(ids.buffers()[2] or b"", "<u4")
        bounds = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))].tolist()
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield data[start:end]

    def _known_ids(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part of a word. Parts not met before are encoded in one call, which costs far less than many."""
        if len(self.known) > WORD_CACHE:
            self.known, self.before = {}, self.known
        new = []
        for part in parts:
            if part not in self.known:
                ids = self.before.get(part)  # parts still in use move on to the present generation
                if ids is None:
                    new.append(part)
                else:
                    self.known[part] = ids
        # In lower case, what looks like a special token need not have been one.
        for special in (False, True):
            some = [p for p in new if p.startswith(b" ") == special]
            self.tokenizer.encode_special_tokens = not special
            found = self.tokenizer.encode_batch_fast([p.strip(b" ").decode() for p in some], add_special_tokens=False)
            self.known.update((p, array("I", e.ids).tobytes()) for p, e in zip(some, found, strict=True))
        return [self.known[p] for p in parts]

    def sentence_ends(self) -> np.ndarray:
        """Ids of the tokens that consist of closing marks of a sentence."""
        vocabulary = self.tokenizer.get_vocab()
        return np.array([i for t, i in vocabulary.items()
                         if (body := t.removesuffix("</w>")) and t != body and not body.strip(".!?")], "<u4")


def choose_cuts(at: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Indices of the cuts that end a sequence, for the least padding plus penalties.

    ``at`` are ascending positions of possible cuts, from 0 to the end of the
    stream, none more than ``length`` after the one before; ``penalty[i]`` is
    the price of cutting there. The last cut is always taken.
    """
    cost, back = np.zeros(len(at)).tolist(), [0] * len(at)
    places, prices = at.tolist(), penalty.tolist()
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for i in range(1, len(places)):
        while places[i] - places[queue[0][1]] > length:
            queue.popleft()
        best, back[i] = queue[0]
        cost[i] = best + length - places[i] + prices[i]
        here = cost[i] + places[i]
        while queue and queue[-1][0] >= here:
            queue.pop()
        queue.append((here, i))
    cuts, i = [], len(places) - 1
    while i > 0:
        cuts.append(i)
        i = back[i]
    return cuts[::-1]


def candidate_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a stream may be cut, with the penalty of each."""
    sentences = np.flatnonzero(np.isin(ids, sentence_ends, kind="table")) + 1
    at = np.unique(np.concatenate(([0], doc_ends, sentences, [len(ids)])))
    gaps = np.diff(at)
    far = np.flatnonzero(gaps > length // 4)  # a very long sentence: it may be cut within
    if len(far):
        more = [np.arange(at[i], at[i + 1], length // 4) for i in far]
        at = np.unique(np.concatenate((at, *more)))
    penalty = np.full(len(at), HARD_CUT)
    penalty[np.isin(at, sentences, kind="table")] = SENTENCE_CUT
    penalty[np.isin(at, doc_ends, kind="table")] = 0.0
    return at, penalty


def _binary_parts(start: int, end: int) -> Iterator[tuple[int, int]]:
    """A stretch cut into parts whose lengths are falling powers of two."""
    while start < end:
        size = 1 << ((end - start).bit_length() - 1)
        yield start, start + size
        start += size


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 4096, end_id: int = 2) -> DataFrame:
    """Packs every document, followed by ``end_id``, into sequences of at most ``length`` tokens.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens`` (with the end token), ``sequence_id``,
    ``offset`` (place in the sequence, without gaps from 0) and ``ids`` (token
    ids as little-endian unsigned 32-bit integers). Sequences follow the stored
    order of the documents. The last stretch of a task is cut into lengths that
    are powers of two, which need no padding.

    A null or empty text is a document of the end token alone. Repeated rows are
    packed as often as they occur, a null id stays null, and other columns are
    ignored. An empty table gives no row. Nothing is shuffled: each task packs
    the rows it reads and plans ``PLAN_TOKENS`` at a time.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
              "`offset` bigint, ids binary")
    if length < 8 or length & (length - 1):
        raise ValueError("length must be a power of two, 8 or more")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        stream = _Stream(encoder.sentence_ends(), length, TaskContext.get().partitionId() << 40)
        out_schema = None
        for batch in batches:
            out_schema = out_schema or pa.schema(
                [(id_col, batch.schema.field(0).type)] + [(n, pa.int64()) for n in _COUNTS] + [("ids", pa.binary())])
            for rows in _by_size(batch):
                for doc, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1)), strict=True):
                    stream.add(doc, np.append(ids, np.uint32(end_id)).astype("<u4"))
                    if stream.held >= PLAN_TOKENS:
                        yield _as_batch(stream.flush(last=False), out_schema)
        if stream.held:
            yield _as_batch(stream.flush(last=True), out_schema)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


_COUNTS = ["start", "length", "doc_tokens", "sequence_id", "offset"]


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``GROUP_BYTES`` of text."""
    sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
    group = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        yield batch.slice(start, end - start)


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


class _Stream:
    """Documents of one task that are not packed yet."""

    def __init__(self, sentence_ends: np.ndarray, length: int, first_sequence: int):
        self.sentence_ends, self.length, self.sequence = sentence_ends, length, first_sequence
        #: Document, its ids before this stretch, all its ids, the stretch.
        self.waiting: list[tuple[object, int, int, np.ndarray]] = []
        self.held = 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.waiting.append((doc, 0, len(ids), ids))
        self.held += len(ids)

    def flush(self, last: bool) -> list[tuple]:
        """Rows of all sequences that are settled: all if ``last``, else all but the last one."""
        waiting = self.waiting
        ids = np.concatenate([w[3] for w in waiting])
        bounds = [0, *np.cumsum([len(w[3]) for w in waiting]).tolist()]
        whole = np.array([before + len(part) == total for _, before, total, part in waiting])
        at, penalty = candidate_cuts(ids, np.array(bounds[1:])[whole], self.sentence_ends, self.length)
        cuts = [0, *at[choose_cuts(at, penalty, self.length)].tolist()]
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        open_from, end = spans.pop()
        if last:
            spans += _binary_parts(open_from, end)
            open_from = end
        rows, k = [], 0
        for begin, stop in spans:
            here = begin
            while here < stop:
                while bounds[k + 1] <= here:
                    k += 1
                to = min(stop, bounds[k + 1])
                doc, before, total, part = waiting[k]
                piece = part[here - bounds[k] : to - bounds[k]]
                rows.append((doc, before + here - bounds[k], len(piece), total, self.sequence, here - begin, piece.tobytes()))
                here = to
            self.sequence += 1
        self.waiting = [(doc, before + (skip := max(0, open_from - bounds[j])), total, part[skip:])
                        for j, (doc, before, total, part) in enumerate(waiting) if bounds[j + 1] > open_from]
        self.held = end - open_from
        return rows
