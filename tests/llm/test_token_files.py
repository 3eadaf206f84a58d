import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from mensario.llm import token_files
from mensario.llm.queries import read_table, token_file_checksums
from mensario.llm.token_files import (
    TokenShard,
    read_index,
    read_token_files,
    write_token_files,
)
from mensario.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　.'|sta1é日😀", "<|endoftext|>", "'ll", "word"]


def vocabulary(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def plain_ids():
    reference = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary("word_bpe_49k.json")
    text = "Some  UPPER case,\nand more"
    expected = (
        tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
    assert Tokenizer.load(path).encode(pa.array([text])).to_pylist() == [expected]


def test_special_tokens_can_be_encoded_as_plain_text():
    (ids,) = (
        Tokenizer.load(special_as_text=True)
        .encode(pa.array(["a<|endoftext|> b"]))
        .to_pylist()
    )
    assert len(ids) > 3 and 50256 not in ids


def test_token_files_contain_all_documents_sorted_by_id(
    spark, tmp_path, tokenizer, plain_ids
):
    texts = [*EDGE_CASE_TEXTS, "second", "first", "first", "without id"]
    ids = [*range(len(EDGE_CASE_TEXTS), 0, -1), -4, -4, -4, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    shards = sorted(
        write_token_files(docs, tmp_path, tokenizer, end_id=0, shards=4).collect()
    )

    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in zip(ids, texts) if doc_id is not None
    )
    expected = [plain_ids(text) + [0] for _, text in sorted_docs]
    all_tokens = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("*.tokens"))]
    )
    assert all_tokens.tolist() == [token for tokens in expected for token in tokens]
    assert [s.base for s in shards] == list(
        accumulate((s.tokens for s in shards), initial=0)
    )[:-1]

    rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in sorted_docs]
    assert [row.token_ids for row in rows] == expected
    assert all(
        all_tokens[row.start : row.start + row.n_tokens].tolist() == row.token_ids
        for row in rows
    )
    with TokenShard(str(tmp_path), shards[-1].shard, shards[-1].id_bytes) as last_shard:
        assert last_shard[-1].tolist() == expected[-1]
    with pytest.raises(FileExistsError):
        write_token_files(docs, tmp_path, tokenizer, end_id=0)


def test_large_ids_use_uint32_and_truncated_file_raises(spark, tmp_path, tokenizer):
    shard = write_token_files(
        documents(spark, ["a"]), tmp_path, tokenizer, end_id=70_000
    ).first()
    (path,) = tmp_path.glob("*.tokens")
    assert np.fromfile(path, "<u4").tolist() == [64, 70_000]
    path.write_bytes(path.read_bytes()[:4])
    with pytest.raises(OSError):
        TokenShard(str(tmp_path), shard.shard, shard.id_bytes)


def test_interrupted_write_is_not_readable_and_can_be_retried(
    spark, tmp_path, tokenizer, monkeypatch
):
    def fail_write(location, blocks):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_files, "write_blocks", fail_write)
        write_token_files(
            documents(spark, ["x", "y"]), tmp_path, tokenizer, end_id=0, shards=2
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, tmp_path)

    write_token_files(documents(spark, ["a"]), tmp_path, tokenizer, end_id=7)
    assert read_token_files(spark, tmp_path).collect() == [(0, 0, 2, [64, 7])]
    index = read_index(str(tmp_path))
    assert (index["tokenizer"], index["end_id"], index["id_bytes"]) == (
        tokenizer.version,
        7,
        2,
    )


def test_empty_input_produces_no_shards(spark, tmp_path, tokenizer):
    assert (
        write_token_files(documents(spark, []), tmp_path, tokenizer, end_id=0).count()
        == 0
    )
    assert read_token_files(spark, tmp_path).count() == 0


def test_sample_document_checksums_match_reference(spark, sample_tables, plain_ids):
    expected, offset = [], 0
    for row in (
        read_table(spark, sample_tables, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(plain_ids(row.text) + [0], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, token_file_checksums(spark, sample_tables).collect()))
        == expected
    )
