"""Encoding texts with a word-level byte-pair vocabulary, and decoding them.

Texts are cut at white space, and every distinct piece of an Arrow batch is
encoded once. All new pieces are merged together: an index maps each pair of
neighbouring symbols to its positions in the whole batch, the ranks that
occur are applied in ascending order, and only the neighbours of merged
positions are looked up again.

Token ids are kept as packed little-endian unsigned 32-bit numbers, the form
that training readers map into memory.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from epitally.llm.words import in_parts, text_bytes

#: White space that Python's ``str.split`` knows and the vocabulary's patterns do not.
_EXTRA_SPACE = re.compile(r"[\x1c-\x1f]")
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Text bytes encoded at once, and total characters of pieces whose ids a task
#: remembers; both bound a task's memory.
_PART_BYTES = 2 << 20
_REMEMBERED = 4_000_000


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (chr(256 + i) for i in range(256 - len(plain)))
    return [chr(b) if b in plain else next(others) for b in range(256)]


@dataclass
class PairVocabulary:
    """A byte-pair vocabulary whose last symbol of each word carries an end mark.

    ``pairs`` holds both symbols of every merge as one sorted number; ``ranks``
    and ``merged`` give its rank and result.
    """

    tokens: list[str]
    special: dict[str, int]
    words: str
    inner: np.ndarray
    final: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    by_rank: np.ndarray
    remembered: dict[str, bytes] = field(default_factory=dict)
    remembered_size: int = 0

    @classmethod
    def read(cls, path: str) -> PairVocabulary:
        """Read a tokenizer file of this kind: NFC, lower case, one split pattern, byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, ids = found["model"], found["model"]["vocab"]
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for text, i in [*ids.items(), *special.items()]:
            tokens[i] = text
        end = model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        by_rank = np.array([(ids[a], ids[b], ids[a.removesuffix(end) + b]) for a, b in merges], dtype=np.int64)
        pairs = by_rank[:, 0] << 32 | by_rank[:, 1]
        order = np.argsort(pairs, kind="stable")
        letters = _byte_letters()
        return cls(
            tokens=tokens,
            special=special,
            words=found["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            inner=np.array([ids[c] for c in letters]),
            final=np.array([ids[c + end] for c in letters]),
            pairs=pairs[order],
            ranks=order,
            by_rank=by_rank,
        )

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each of ``pieces``, which hold no white space."""
        plain = [p for p in pieces if not any(s in p for s in self.special)]
        found = dict(zip(plain, self._encode_plain(plain), strict=True))
        cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        for piece in pieces:
            if piece not in found:
                parts = [p for p in cut.split(piece) if p]
                coded = iter(self._encode_plain([p for p in parts if p not in self.special]))
                found[piece] = b"".join(
                    [np.uint32(self.special[p]).tobytes() if p in self.special else next(coded) for p in parts]
                )
        return [found[p] for p in pieces]

    def _encode_plain(self, pieces: list[str]) -> list[bytes]:
        """All ``pieces`` go through the text rules as the lines of one string."""
        lines = unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower()
        words: dict[str, int] = {"\n": 0}
        order = np.array(
            [words.setdefault(w, len(words)) for w in regex.findall(self.words + "|\n", lines)], dtype=np.int64
        )
        encoded = [b"", *self._merge([w.encode() for w in words if w != "\n"])]
        packed = b"".join(map(encoded.__getitem__, order.tolist()))
        ends = np.cumsum(np.array([*map(len, encoded)])[order]) if len(order) else order
        edges = [0, *ends[order == 0].tolist(), len(packed)]
        return [packed[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)][: len(pieces)]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        first = np.concatenate(([0], np.cumsum([len(w) for w in words])))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        size = len(data)
        symbols = np.append(self.inner[data], -1)
        symbols[first[1:] - 1] = self.final[data[first[1:] - 1]]
        after = np.arange(1, size + 2)
        after[first[1:] - 1] = size
        before = np.arange(-1, size)
        before[first[:-1]] = size
        before = np.append(before, size)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            pair = symbols[at] << 32 | np.maximum(symbols[after[at]], 0)
            slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = (self.pairs[slot] == pair) & (after[at] < size)
            at, ranks = at[known], self.ranks[slot[known]]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            edges = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, group in zip(ranks[edges].tolist(), np.split(at, edges[1:]), strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(group)

        add(np.arange(size))
        while active:
            rank = heapq.heappop(active)
            left, right, result = self.by_rank[rank]
            at = _distinct(np.concatenate(index.pop(rank)))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at):
                at = _without_overlaps(at, after)
            gone = after[at]
            symbols[at] = result
            symbols[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            before[size] = size
            near = before[at]
            add(_distinct(np.concatenate((near[near < size], at))))
        kept = symbols[:size] >= 0
        packed = symbols[:size][kept].astype("<u4").tobytes()
        ends = (4 * np.concatenate(([0], np.cumsum(kept)))[first]).tolist()
        return [packed[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text. A null text has none."""
        new: set[str] = set()
        for text in texts:
            new.update(_split(text))
        missing = new.difference(self.remembered)
        if self.remembered_size + sum(map(len, missing)) > _REMEMBERED:
            self.remembered.clear()
            self.remembered_size = 0
            missing = new
        self.remembered_size += sum(map(len, missing))
        missing = list(missing)
        self.remembered.update(zip(missing, self.encode_pieces(missing), strict=True))
        for text in texts:
            yield b"".join(map(self.remembered.__getitem__, _split(text)))


def _split(text: str | None) -> list[str]:
    if not text:
        return []
    return [p for p in _SPACE.split(text) if p] if _EXTRA_SPACE.search(text) else text.split()


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def decode(packed: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens' texts, with a space between each two; special tokens included."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    ids, first = text_bytes(packed)
    found = tokens.take(pa.array(np.ascontiguousarray(ids).view("<u4")))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first // 4), found), " ")


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of equal symbols in a row, pairs from the left that share none."""
    kept, taken = [], -1
    for i, following in zip(at.tolist(), after[at].tolist(), strict=True):
        if i != taken:
            kept.append(i)
            taken = following
    return np.array(kept, dtype=np.int64)


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text), whole texts, and what they decode to.

    ``doc_id``, ``token_ids`` (packed) and ``decoded``. A null or blank text has
    no tokens; its ``token_ids`` and ``decoded`` are empty. Repeated rows and
    rows without a doc_id are encoded like others; no rows give none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PairVocabulary.read(vocabulary_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        tokens = pa.array(vocabulary.tokens, pa.string())
        for batch in in_parts(batches, 1, _PART_BYTES):
            ids = pa.array(vocabulary.encode(batch.column(1).to_pylist()), pa.binary())
            texts = decode(ids, tokens).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, texts], names=["doc_id", "token_ids", "decoded"])

    schema = "doc_id long, token_ids binary, decoded string"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(encode, schema)
