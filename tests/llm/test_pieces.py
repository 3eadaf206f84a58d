import os
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from mensario.llm.pieces import PieceModel, decode_documents, encode_documents
from mensario.llm.queries import piece_encodings, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [*" \n\t.=-_*aabé▁日本😀\x001", " " * 17, "the", "ing", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def build_model_file(
    scores: dict[str, float], algorithm: int, extra_kind: int = 3, symbols=()
) -> bytes:
    """Serialize a synthetic vocabulary as a SentencePiece model protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    special = encode_piece("<unk>", 0, 2) + encode_piece("<s>", 0, extra_kind)
    special += b"".join(encode_piece(symbol, 0, 4) for symbol in symbols)
    normal = b"".join(encode_piece(piece, score, 1) for piece, score in scores.items())
    return (
        special
        + normal
        + encode_field(2, bytes([24, algorithm]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_encode_matches_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library.encode, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), max_size=4))
def test_decode_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int64())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


@pytest.mark.parametrize("algorithm", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_small_models_with_tied_scores_and_unknown_characters(algorithm, seed):
    rng = random.Random(seed)
    suffixes = ["".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(60)]
    pieces = [rng.choice("▁abc") + suffix for suffix in suffixes]
    proto = build_model_file(
        {piece: -rng.randint(1, 8) for piece in [*"▁abc", *pieces]}, algorithm
    )
    texts = [
        "".join(rng.choices("aaabbbccc  xé", k=rng.randrange(40))) for _ in range(500)
    ]
    small_model = PieceModel(proto)
    reference = sentencepiece.SentencePieceProcessor(model_proto=proto)
    ids = small_model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert small_model.decode(ids).to_pylist() == [
        reference.decode(row) or "" for row in ids.to_pylist()
    ]


@pytest.mark.parametrize(("algorithm", "kind"), [(1, 4), (1, 5), (2, 5)])
def test_rejects_user_defined_unigram_pieces_and_unused_pieces(algorithm, kind):
    with pytest.raises(ValueError):
        PieceModel(build_model_file({"a": -1}, algorithm, extra_kind=kind))


def test_user_defined_pieces_are_not_split_or_merged():
    rng = random.Random(0)
    symbols = ["<turn>", "<turn>>", "cc", "ccc", "▁b", "bca", "(é", "*"]
    pieces = [*"▁abc<>", "▁a", "ab", "ac", "ca", "abc", "acc", "aa", "a<", ">a"]
    proto = build_model_file(
        {piece: -rng.randint(1, 8) for piece in pieces}, 2, symbols=symbols
    )
    fragments = [*"aabbcc  <>(é*", "<turn>", "<turn"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    small_model = PieceModel(proto)
    reference = sentencepiece.SentencePieceProcessor(model_proto=proto)
    ids = small_model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert set(reference.piece_to_id(symbols)) <= set(ids.flatten().to_pylist())
    assert small_model.decode(ids).to_pylist() == [
        reference.decode(row) or "" for row in ids.to_pylist()
    ]


def test_encodes_word_exceeding_lattice_size(model, library):
    word = "".join(random.Random(0).choices("aeinrst", k=40_000))
    assert model.encode(pa.array([word])).to_pylist() == [library.encode(word)]


@pytest.mark.parametrize("unit", ["a", "=", " ", "the", "ACGT", "restart"])
def test_encodes_long_repetitions_with_alignment_shifts(model, library, unit):
    run = unit * (2500 // len(unit))
    texts = [run, f"s{run}e{run}{unit[0] * 3}"]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_long_word_whose_first_piece_depends_on_last_character():
    chars = [chr(0x4E00 + i) for i in range(1201)]
    pair_scores = {a + b: i - 2000 for i, (a, b) in enumerate(pairwise(chars))}
    proto = build_model_file(dict.fromkeys(["▁", *chars], -3000) | pair_scores, 2)
    texts = ["".join(chars), "".join(chars[:-1])]
    expected = sentencepiece.SentencePieceProcessor(model_proto=proto).encode(texts)
    assert expected[0][1] != expected[1][1]
    assert PieceModel(proto).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("algorithm", [1, 2], ids=["unigram", "bpe"])
def test_small_models_encode_long_words(algorithm):
    rng = random.Random(algorithm)
    pieces = ["".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(40)]
    proto = build_model_file(
        {piece: -rng.randint(1, 8) for piece in [*"▁ab", *pieces]}, algorithm
    )
    texts = ["".join(rng.choices("aaab", k=length)) for length in (1025, 1100, 17_000)]
    expected = sentencepiece.SentencePieceProcessor(model_proto=proto).encode(texts)
    assert PieceModel(proto).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_texts_round_trip(spark, model, library):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "n_tokens", lit("old")
    )
    encoded = encode_documents(docs, model)
    assert encoded.columns == [*docs.columns, "token_ids"]
    decoded = decode_documents(encoded.drop("text"), model).collect()
    assert [row.text for row in decoded] == [text or "" for text in EDGE_CASE_TEXTS]
    assert all(row.token_ids == library.encode(row.text) for row in decoded)
    assert all(row.n_tokens == len(row.token_ids) for row in decoded)


def test_verify_flags_round_trip_mismatch(spark, model):
    verified = encode_documents(
        documents(spark, ["a b", "a▁b", None]), model, verify=True
    )
    assert [row.round_trip for row in verified.collect()] == [True, False, True]


def test_decode_handles_invalid_ids_and_empty_input(spark, model):
    id_lists = [None, [None, -1, 10**10], [1, 258]]
    ids_df = spark.createDataFrame(list(zip(id_lists)), "token_ids array<long>")
    assert [row.text for row in decode_documents(ids_df, model).collect()] == [
        "",
        " ⁇ " * 3,
        "�",
    ]
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).count()
        == 0
    )


def test_sample_document_encodings_match_sentencepiece(spark, sample_tables, library):
    docs = read_table(spark, sample_tables, "documents").collect()
    actual = piece_encodings(spark, sample_tables).collect()
    expected = {row.doc_id: library.encode(row.text) for row in docs}
    assert {row.doc_id: row.token_ids for row in actual} == expected
    assert all(row.round_trip for row in actual)
