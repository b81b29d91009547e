"""Piece encoding against the sentencepiece library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from epitally.llm.piece_encoding import PieceVocabulary, encode_with_offsets

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    "", " ", "   ", "a", " a  b ", "\n\n x\t", "a▁b ▁ c", "<s>hi</s><0x41>", "é𝔘​\x00", "x" * 3000, " " * 77 + "y",
    "ｱｲ ﬁne ㍿ é  ½　z ", "aaaa aaaaa", "1234.5", "Ａ­Ｂ", "�", "in̈ ﷺ  ",
]


def _texts():
    rnd = random.Random(11)
    letters = "aabeinrst  ▁.,\n1éßｱﬁ中𝔘́\x01"
    return ODD + ["".join(rnd.choice(letters) for _ in range(rnd.randrange(60))) for _ in range(1500)]


@pytest.fixture(scope="module")
def mapped_file(tmp_path_factory):
    """The vocabulary with a character map that folds widths and joins spaces, in place of none."""
    model = ModelProto()
    with open(PATH, "rb") as file:
        model.ParseFromString(file.read())
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path_factory.mktemp("pieces") / "mapped.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("mapped", [False, True])
def test_pieces_bytes_and_text_equal_the_library(mapped, mapped_file):
    path = mapped_file if mapped else PATH
    library, vocabulary = SentencePieceProcessor(model_file=path), PieceVocabulary.read(path)
    for text in _texts():
        ids, begins = (x.tolist() for x in vocabulary.encode(text))
        assert ids == library.encode(text, add_eos=True), text
        assert vocabulary.decode(ids) == library.decode(ids), text
        spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(begins[:-1], begins[1:], strict=True)) == spans, text


def test_loose_bytes_decode_like_the_library():
    library, vocabulary = SentencePieceProcessor(model_file=PATH), PieceVocabulary.read(PATH)
    rnd = random.Random(2)
    for _ in range(300):
        ids = [rnd.randrange(3, 400) for _ in range(9)]
        assert vocabulary.decode(ids) == library.decode(ids)


def test_every_row_is_encoded(spark):
    rows = [(1, "a b", "x"), (1, "a b", "y"), (2, None, "z"), (None, "c", "n")]
    df = spark.createDataFrame(rows, "doc_id long, text string, begins string")
    found = encode_with_offsets(df, PATH)
    assert sorted((r.doc_id or 0, len(r.piece_ids), r.decoded) for r in found.collect()) == [
        (0, 2, "c"), (1, 3, "a b"), (1, 3, "a b"), (2, 1, ""),
    ]
    assert encode_with_offsets(df.where("false"), PATH).count() == 0
