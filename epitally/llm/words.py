"""Words of text columns as 64-bit numbers, computed a whole Arrow batch at a time.

A word is a longest run of bytes other than space and the control characters
9 to 13. Operators that compare passages work on these numbers: they are the
same in every task and session, and two different words share one with a
chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words.
SEPARATORS = b" \t\n\v\f\r"
#: Text bytes worked on at once; bounds the temporary arrays.
PIECE_BYTES = 1 << 18

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SEPARATORS)] = False
_IN_PLAIN_WORD = np.zeros(256, dtype=bool)
_IN_PLAIN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


#: The longest powers computed so far for each base. Workers live on, so one table per base is kept, no longer than needed.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for ``i`` below ``size``."""

    def powers(b: int) -> np.ndarray:
        table = np.full(1 << (size - 1).bit_length(), b, dtype=np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table, out=table)

    if base not in _POWERS or len(_POWERS[base][0]) < size:
        _POWERS[base] = powers(base), powers(pow(base, -1, 1 << 64))
    up, down = _POWERS[base]
    return up[:size], down[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (uint64) scrambled so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` after one another, and where each begins
    (one offset more than there are texts). A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def in_parts(batches: Iterator[pa.RecordBatch], text: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows whose column ``text`` holds at most ``most`` bytes.

    This bounds a task's memory; only a single longer text exceeds it.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word goes past one of ``offsets``."""
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _pieces(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of ``data`` of about PIECE_BYTES that end between two words."""
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE_BYTES)
        while end < len(data):
            gaps = np.flatnonzero(~in_word[data[end : end + 4096]])
            edge = offsets[np.searchsorted(offsets, end)]
            if len(gaps) or edge <= end + 4096:
                end = min(end + int(gaps[0]) if len(gaps) else len(data), int(edge))
                break
            end = min(len(data), end + 4096)
        yield at, end
        at = end


def hashed_words(
    texts: pa.Array, fold_case: bool = False, plain: bool = False, opening: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The words of all ``texts`` as uint64 numbers, and the index of each text's first word.

    ``fold_case`` takes A-Z as a-z; other letters stay as they are. ``plain``
    ends words at ASCII punctuation and symbols too. With ``opening``, only so
    many first bytes of each word count.
    """
    data, offsets = text_bytes(texts)
    hashes, starts, _ = _hashed(data, offsets, fold_case, _IN_PLAIN_WORD if plain else _IN_WORD, opening)
    return hashes, np.searchsorted(starts, offsets)


def distinct_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number, count over all ``texts``, and bytes of every distinct word."""
    data, offsets = text_bytes(texts)
    hashes, starts, ends = _hashed(data, offsets, fold_case)
    numbers, at, counts = np.unique(hashes, return_index=True, return_counts=True)
    raw = data.tobytes()
    words = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
    return numbers, counts, [w.lower() for w in words] if fold_case else words


def _hashed(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool, in_word: np.ndarray = _IN_WORD, opening: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, first byte and end of every word."""
    hashes, starts_all, ends_all = [], [], []
    for begin, end in _pieces(data, offsets, in_word):
        piece = data[begin:end]
        inner = offsets[(offsets > begin) & (offsets < end)] - begin
        starts, ends = word_spans(piece, np.concatenate(([0], inner, [end - begin])), in_word)
        if fold_case:
            piece = _FOLDED[piece]
        up, down = _powers(_BYTE_BASE, len(piece) + 1)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        stops = ends if opening is None else np.minimum(ends, starts + opening)
        hashes.append(mixed((total[stops] - total[starts]) * down[starts]))
        starts_all.append(starts + begin)
        ends_all.append(ends + begin)
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return none.view(np.uint64), none, none
    return np.concatenate(hashes), np.concatenate(starts_all), np.concatenate(ends_all)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A number for every ``length`` consecutive ``words``; entry i starts at word i."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(_WORD_BASE, len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mixed((total[length:] - total[:-length]) * down[: len(words) - length + 1])
