"""Pieces of a unigram model against the library's own; the vocabulary is written by hand, not trained."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from tillwatch.llm.sentence_pieces import encode_and_check


@pytest.fixture
def model(tmp_path):
    """Short strings of four letters as pieces, with made-up scores that add up without rounding."""
    rng = random.Random(9)
    kind = proto.ModelProto.SentencePiece
    made = proto.ModelProto()
    add = lambda text, score, type=kind.NORMAL: made.pieces.add(piece=text, score=score, type=type)
    add("<unk>", 0, kind.UNKNOWN), add("<s>", 0, kind.CONTROL), add("</s>", 0, kind.CONTROL)
    for b in range(256):
        add(f"<0x{b:02X}>", 0, kind.BYTE)
    own = {"▁", "a", "b", "é", "▁▁"} | {"".join(rng.choices("abcé", k=rng.randint(2, 6))) for _ in range(150)}
    own |= {"▁" + piece for piece in rng.sample(sorted(own - {"▁", "▁▁"}), 60)}
    for piece in sorted(own):
        add(piece, -rng.randint(8, 100) / 8)
    made.trainer_spec.model_type, made.trainer_spec.byte_fallback = proto.TrainerSpec.UNIGRAM, True
    made.normalizer_spec.name, made.normalizer_spec.remove_extra_whitespaces = "identity", False
    path = tmp_path / "unigram.model"
    path.write_bytes(made.SerializeToString())
    return str(path)


def test_best_paths_equal_the_library(spark, model):
    rng = random.Random(10)
    texts = [None, "", " ", "c", "  ab  \n ca", "x" * 300, "日本 abcab"] + ["".join(rng.choices("aabbccéé x\n", k=rng.randint(1, 200))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(encode_and_check(docs, model).collect())
    assert [r.ids for r in rows] == sentencepiece.SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])
    assert all(r.comes_back for r in rows)
