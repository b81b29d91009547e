"""Encoding texts with a sentence-piece vocabulary, with the bytes that every piece came from.

1. A text is normalised by the vocabulary's compiled character map: at each
   place, the longest entry that fits is replaced. Every character that comes
   out remembers the byte at which its source began.
2. The normalised text is cut where no piece can reach across, before a run of
   spaces. Each distinct part is merged once: of all neighbours that form a
   piece, the best goes first, and of equals the leftmost.
3. Pieces are as long as their characters, so running sums lead from pieces to
   characters, and the remembered bytes from there to the original text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epitally.llm.words import in_parts

#: Stands for a space in pieces.
SPACE = "▁"
_PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Text bytes encoded at once, and total characters of parts whose ids a task remembers.
_PART_BYTES = 2 << 20
#: Characters up to which looking through all pairs is the quickest way to merge.
_WORD = 100
_REMEMBERED = 6_000_000


class CharacterMap:
    """The compiled map of a vocabulary: a double-array trie from byte strings to replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, str] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        unit, node, found = self.units[0], 0, None
        for n in range(at, len(text)):
            # A unit holds the distance to its children, its own byte, and whether an entry ends there.
            node ^= (unit >> 10) << ((unit & 0x200) >> 6) ^ text[n]
            unit = self.units[node]
            if unit & 0x800000FF != text[n]:
                break
            if unit & 0x100:
                found = n + 1 - at, self.units[node ^ (unit >> 10) << ((unit & 0x200) >> 6)] & 0x7FFFFFFF
        if found is None:
            return None
        length, begin = found
        return length, self.replacements[begin : self.replacements.index(0, begin)].decode()


def _merged_word(part: str, scores: dict[str, float]) -> list[str]:
    """Pieces of a short text: each step looks through all pairs."""
    pieces, none = list(part), -np.inf
    pairs = [scores.get(a + b, none) for a, b in zip(part, part[1:], strict=False)]
    while pairs and (best := max(pairs)) > none:
        i = pairs.index(best)
        pieces[i] += pieces.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = scores.get(pieces[i - 1] + pieces[i], none)
        if i < len(pairs):
            pairs[i] = scores.get(pieces[i] + pieces[i + 1], none)
    return pieces


def _merged_run(part: str, scores: dict[str, float]) -> list[str]:
    """The same pieces for a text of any length: a heap holds the pairs."""
    pieces = list(part)
    after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
    pairs = [(-scores[x + y], i, x + y) for i, (x, y) in enumerate(zip(part, part[1:], strict=False)) if x + y in scores]
    heapq.heapify(pairs)
    while pairs:
        _, i, both = heapq.heappop(pairs)
        j = after[i]
        # Either piece may have been merged since.
        if not pieces[i] or j == len(part) or pieces[i] + pieces[j] != both:
            continue
        pieces[i], pieces[j] = both, ""
        after[i] = j = after[j]
        if j < len(part):
            before[j] = i
            if both + pieces[j] in scores:
                heapq.heappush(pairs, (-scores[both + pieces[j]], i, both + pieces[j]))
        h = before[i]
        if h >= 0 and pieces[h] + both in scores:
            heapq.heappush(pairs, (-scores[pieces[h] + both], h, pieces[h] + both))
    return [p for p in pieces if p]


@dataclass
class PieceVocabulary:
    """Pieces with their scores and packed ids, and how texts are normalised for them.

    ``texts`` and ``characters`` give each id's bytes and length, and
    ``continues`` tells which ids are bytes inside a character.
    """

    scores: dict[str, float]
    packed: dict[str, bytes]
    packed_bytes: list[bytes]
    continues: np.ndarray
    end_id: int
    texts: list[bytes]
    characters: np.ndarray
    character_map: CharacterMap | None
    opens_with_space: bool
    single_spaces: bool
    remembered: dict[str, bytes] = field(default_factory=dict)
    remembered_size: int = 0

    @classmethod
    def read(cls, path: str) -> PieceVocabulary:
        """Read a model file of merged pieces with byte fallback.

        Refuses what this encoder doesn't do: other kinds of model, pieces that
        users defined or that hold a space after another character.
        """
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model, kinds = ModelProto(), ModelProto.SentencePiece
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trainer = model.normalizer_spec, model.trainer_spec
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        known = {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        if (
            trainer.model_type != TrainerSpec.BPE
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or not rules.escape_whitespaces
            or {p.type for p in model.pieces} - known
            or any(SPACE in p.lstrip(SPACE) for p in normal)
        ):
            raise ValueError(f"{path} is not a vocabulary of merged pieces that this encoder can read")
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        texts, characters = [b""] * len(model.pieces), np.zeros(len(model.pieces), dtype=np.int64)
        for piece, i in normal.items():
            texts[i], characters[i] = piece.replace(SPACE, " ").encode(), len(piece)
        for byte, i in byte_ids.items():
            texts[i] = bytes([byte])
        continues = np.zeros(len(model.pieces), dtype=bool)
        continues[[byte_ids[b] for b in range(0x80, 0xC0)]] = True
        return cls(
            scores={p: model.pieces[i].score for p, i in normal.items()},
            packed={p: i.to_bytes(4, "little") for p, i in normal.items()},
            packed_bytes=[byte_ids[b].to_bytes(4, "little") for b in range(256)],
            continues=continues,
            end_id=next(i for i, p in enumerate(model.pieces) if p.piece == trainer.eos_piece),
            texts=texts,
            characters=characters,
            character_map=CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None,
            opens_with_space=rules.add_dummy_prefix,
            single_spaces=rules.remove_extra_whitespaces,
        )

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` as the pieces spell it, and the byte of ``text`` at which each character's source begins.

        One more offset gives the end of the last source.
        """
        data = text.encode()
        if self.character_map is None:
            sources = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)
            spelled = text
        else:
            spelled, sources = self._mapped(data)
        ends = np.append(sources, len(data))
        if self.single_spaces:
            kept = [m.span() for m in re.finditer("[^ ]+ ?", spelled)]
            if kept and spelled[kept[-1][1] - 1] == " ":
                kept[-1] = (kept[-1][0], kept[-1][1] - 1)
            at = np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(*span) for span in kept]])
            # What follows the last kept character belongs to no piece.
            ends = np.append(ends[at], ends[at[-1] + 1] if len(at) else 0)
            spelled = "".join(spelled[a:b] for a, b in kept)
        if spelled and self.opens_with_space:
            spelled, ends = " " + spelled, np.append(self._opening(data), ends)
        return spelled.replace(" ", SPACE), ends

    def _opening(self, data: bytes) -> int:
        """The byte that the space before a text stands for: the first one after spaces that go."""
        at = 0
        while self.single_spaces and (found := self._replaced(data, at))[1] == " ":
            at += found[0]
        return at

    def _replaced(self, data: bytes, at: int) -> tuple[int, str]:
        """Bytes that are read at ``at``, and what they become; a character without an entry stays."""
        found = self.character_map.longest(data, at) if self.character_map else None
        length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        return found or (length, data[at : at + length].decode())

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray]:
        at, out, sources = 0, [], []
        while at < len(data):
            length, text = self._replaced(data, at)
            out.append(text)
            sources += [at] * len(text)
            at += length
        return "".join(out), np.array(sources, dtype=np.int64)

    def _merged(self, part: str) -> bytes:
        """Packed ids of a part of normalised text."""
        pieces = _merged_word(part, self.scores) if len(part) <= _WORD else _merged_run(part, self.scores)
        return b"".join([self.packed.get(p) or b"".join([self.packed_bytes[b] for b in p.encode()]) for p in pieces])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text`` and an end, and the byte at which each one's source begins."""
        spelled, sources = self.normalised(text or "")
        parts, known = _PARTS.findall(spelled), self.remembered
        found = []
        for part in parts:
            ids = known.get(part)
            if ids is None:
                ids = known[part] = self._merged(part)
                self.remembered_size += len(part)
            found.append(ids)
        if self.remembered_size > _REMEMBERED:
            known.clear()
            self.remembered_size = 0
        ids = np.frombuffer(b"".join(found), dtype="<u4")
        lengths = self.characters[ids]
        # The last byte of a character stands for all of it.
        is_byte = np.flatnonzero(lengths == 0)
        lengths[is_byte] = ~self.continues[np.append(ids, self.end_id)[is_byte + 1]]
        begins = sources[np.concatenate(([0], np.cumsum(lengths)))] if len(ids) else np.array([len((text or "").encode())])
        return np.append(ids, self.end_id).astype(np.int32), begins.astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for; a byte that is part of no character becomes U+FFFD."""
        text = b"".join(map(self.texts.__getitem__, ids))
        if self.opens_with_space or self.single_spaces:
            text = text.removeprefix(b" ")
        try:
            return text.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", text.decode(errors="surrogateescape"))


def encode_with_offsets(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text), whole texts, and the text they decode to.

    ``doc_id``, ``piece_ids``, ``begins`` and ``decoded``. Piece i comes from
    the text's UTF-8 bytes from ``begins[i]`` up to ``begins[i + 1]``; of a
    character that is spelled in bytes, the last piece has them all. The end,
    which has no bytes, closes every text; a null or empty one has nothing
    else. Repeated rows and rows without a doc_id are encoded like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceVocabulary.read(vocabulary_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in in_parts(batches, 1, _PART_BYTES):
            found = [vocabulary.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                    pa.array([begins for _, begins in found], pa.list_(pa.int32())),
                    pa.array([vocabulary.decode(ids.tolist()) for ids, _ in found], pa.string()),
                ],
                names=["doc_id", "piece_ids", "begins", "decoded"],
            )

    schema = "doc_id long, piece_ids array<int>, begins array<int>, decoded string"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(encode, schema)
