"""Tests for the lattice tokenizer, using the SentencePiece library as the reference."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.results import evaluate, rows_of
from topicloom.llm import queries
from topicloom.llm.piece_codec import COMMON_WORDS, decode_ids, encode
from topicloom.llm.piece_model import load_piece_model


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def texts(library):
    rng = random.Random(5)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(pieces[: rng.choice([300, 3_000, 32_000])], k=60))
            for _ in range(400)
        ),
        *(
            "".join(rng.choices(chars, k=200))
            for chars in ("ab", "=-", " a", ". ", "*/", "eors")
            for _ in range(10)
        ),
        *(f"x{char * count}y" for char in " a-." for count in range(1, 50)),
        "<s> </s> <unk> <0x41> a▁b \U000e0041꧅",
        "lo" * 40_000 + " " * 700 + "end",
        random_text(rng, 100_000),
    ]


@pytest.mark.parametrize("common_words", [COMMON_WORDS, 50])
def test_token_ids_match_sentencepiece(spark, model, library, texts, common_words):
    actual = (
        encode(documents(spark, texts), model, common_words)
        .toArrow()
        .sort_by("doc_id")["ids"]
        .to_pylist()
    )
    for ids, text in zip(actual, texts, strict=True):
        assert ids == (None if text is None else library.encode(text)), text


def test_unigram_model_selects_highest_scoring_path(spark, model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(6)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.uniform(2, 12)
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [random_text(rng, 8) + " ꧅\n!" for _ in range(100)]
    library = SentencePieceProcessor(model_file=str(path))
    for (_, ids), text in zip(
        rows_of(encode(documents(spark, texts), load_piece_model(path))),
        texts,
        strict=True,
    ):
        assert library.decode(ids) == text
        assert sum(map(library.get_score, ids)) == pytest.approx(
            sum(map(library.get_score, library.encode(text)))
        )


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (path := tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_piece_model(path)


def test_encodes_every_row_and_preserves_other_columns(spark, model, library):
    rows = [
        (1, "rare words"),
        (1, "rare words"),
        (1, "other words"),
        (None, "no id"),
        (None, "none either"),
    ]
    encoded_df = encode(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)).selectExpr(
            "*", "0 AS ids"
        ),
        model,
        0,
    )
    assert encoded_df.columns == ["doc_id", *INTERNAL_COLUMN_NAMES, "ids"]
    assert sorted(rows_of(encoded_df, "ids")) == sorted(
        (library.encode(text),) for _, text in rows
    )


def test_decode_matches_sentencepiece_and_skips_invalid_ids(
    spark, model, library, texts
):
    id_lists = [
        *(
            library.encode(text or "", add_bos=True, add_eos=True)
            for text in texts[:60]
        ),
        [],
        [0, 264],
        [35, 264],
    ]
    edge_cases = {None: None, "a": [None, -1, 264, 99_999], "�": [3 + 0xC3]}
    actual = evaluate(
        spark,
        lambda ids: decode_ids(ids, model),
        [*id_lists, *edge_cases.values()],
        "array<int>",
    )
    assert actual == [*(library.decode(ids) or "" for ids in id_lists), *edge_cases]


def test_query_round_trips_every_sample_text(spark, library, sample_dir):
    docs = rows_of(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True) for doc_id, text in docs
    ]
    assert rows_of(queries.piece_round_trip(spark, sample_dir)) == expected


def test_encode_does_not_require_doc_id(spark):
    texts_df = spark.createDataFrame(
        [("a", "two words"), ("b", None)], "name string, text string"
    )
    encoded_df = encode(texts_df, queries.piece_model(), verify=True)
    assert rows_of(encoded_df.selectExpr("name", "array_size(ids)", "round_trip")) == [
        ("a", 2, True),
        ("b", None, True),
    ]
