"""Splitting UTF-8 text into tokens and hashing them, a whole text at a time.

A byte class decides what a token is: class 0 separates tokens, and a token is
a longest run of one other class. Tokens are hashed to 64 bits with numpy
sums over the bytes, so no Python object is made for a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer texts are cut where tokens are separated.
BLOCK = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_STEP, BLOCK)
_DOWN = _powers(_BACK, BLOCK)
#: A random value for each byte; _FOLDED gives A-Z the values of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED = BYTE_VALUES.copy()
_FOLDED[65:91] = BYTE_VALUES[97:123]


def byte_classes(word: bytes = b"", mark: bytes = b"", rest: int = 1) -> np.ndarray:
    """Class 0 for ASCII white space, 1 for ``word``, 2 for ``mark`` and ``rest`` for other bytes."""
    out = np.full(256, rest, np.uint8)
    out[list(word)] = 1
    out[list(mark)] = 2
    out[list(b" \t\n\x0b\x0c\r")] = 0
    return out


#: Words are what white space separates.
WORDS = byte_classes()
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Runs of letters and digits (every non-ASCII byte counts as a letter), and runs of punctuation.
WORDS_AND_MARKS = byte_classes(mark=_PUNCTUATION)
#: Runs of letters and digits alone.
BARE_WORDS = np.where(WORDS_AND_MARKS == 2, 0, WORDS_AND_MARKS).astype(np.uint8)


def running_sums(data: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch follows: (sums[end] - sums[start]) * down[start]."""
    n = len(data)
    up, down = (_UP, _DOWN) if n <= BLOCK else (_powers(_STEP, n), _powers(_BACK, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else BYTE_VALUES)[data] * up[:n], out=sums[1:])
    return sums, down


def _block(data: np.ndarray, classes: np.ndarray, fold_case: bool, stems: tuple[int, ...]
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = classes[data]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts = np.concatenate(([0], edges))
    ends = np.concatenate((edges, [len(data)]))
    keep = kind[starts] != 0
    starts, ends = starts[keep], ends[keep]
    sums, down = running_sums(data, fold_case)
    if stems:
        longer = [(starts[at], starts[at] + n) for n in stems for at in [ends - starts > n]]
        starts, ends = (np.concatenate(x) for x in zip((starts, ends), *longer, strict=True))
    return mix((sums[ends] - sums[starts]) * down[starts]), data[starts], data[ends - 1]


def hash_tokens(text: bytes | np.ndarray, classes: np.ndarray = WORDS, fold_case: bool = True,
                stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, first byte and last byte of each token of a UTF-8 text, in order.

    With ``fold_case``, A-Z count as a-z. ``stems`` adds the first so many bytes
    of longer tokens, after the tokens themselves. An empty text has no token.
    """
    data = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text
    if not len(data):
        none = np.zeros(0, np.uint64)
        return none, none.astype(np.uint8), none.astype(np.uint8)
    if len(data) <= BLOCK:
        return _block(data, classes, fold_case, stems)
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(classes[data[at:end]] == 0)
            if len(gaps) and gaps[-1]:
                end = at + int(gaps[-1])
            else:  # one token fills the block: it ends at the next white space
                found = _SPACE.search(data, end)
                end = found.start() if found else len(data)
        parts.append(_block(data[at:end], classes, fold_case, stems))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow column, without a copy; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    if at is None or not len(column):
        yield from (np.zeros(0, np.uint8) for _ in range(len(column)))
        return
    at = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[at[i] : at[i + 1]] if valid[i] else data[:0]
