import random
from collections import defaultdict

import pyarrow as pa
import pytest

from mensario.llm import token_counts
from mensario.llm.token_counts import TokenLedger, count_tokens
from mensario.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_conflicting_columns,
)

COUNTS_SCHEMA = "doc_id long, tokenizer_version string, source string, lang string, n_tokens long, n_bytes long"


def reference_totals(rows):
    groups = defaultdict(list)
    for _, *key, n_tokens, n_bytes in rows:
        groups[tuple(key)].append((1, n_tokens or 0, n_bytes or 0))
    return sorted(
        ((*key, *map(sum, zip(*counts))) for key, counts in groups.items()), key=repr
    )


def test_counts_tokens_and_bytes_for_every_row(spark):
    tokenizer = Tokenizer.load()
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    counts = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), tokenizer
    ).collect()
    assert [row.n_tokens for row in counts] == list(
        map(len, tokenizer.encode(pa.array(texts)))
    )
    assert [row.n_bytes for row in counts] == [len(text.encode()) for text in texts]


def test_totals_reflect_upserts_and_deletes(spark, tmp_path):
    ledger, state, rng = TokenLedger(spark, tmp_path, max_parts=3), {}, random.Random(0)
    for batch_id in range(5):
        deleted_ids = rng.sample(range(40), 6)
        keys = [(rng.randrange(30), rng.choice(["v1", "v2", None])) for _ in range(30)]
        groups = [("web", "en"), ("web", None), (None, "en"), (None, None)]
        upserts = {
            key: (*key, *rng.choice(groups), rng.randrange(99), 5) for key in keys
        }
        deletes = spark.createDataFrame(
            [(i,) for i in [*deleted_ids, deleted_ids[0], None]], "doc_id long"
        )
        assert ledger.commit(
            batch_id,
            spark.createDataFrame(list(upserts.values()), COUNTS_SCHEMA),
            deletes,
        )
        state = {
            key: row for key, row in state.items() if key[0] not in deleted_ids
        } | upserts
        assert collect_sorted_rows(ledger.totals()) == reference_totals(state.values())

    overall = (
        ledger.rollup().filter("level = 'all' AND tokenizer_version = 'v1'").collect()
    )
    assert [row.tokens for row in overall] == [
        sum(r[4] for r in state.values() if r[1] == "v1")
    ]


def test_commit_deduplicates_by_key_and_keeps_null_id_rows(spark, tmp_path):
    null_id_rows = [(None, "v", "web", "en", 2, 2)] * 2 + [
        (None, "v", "web", "en", None, None)
    ]
    retained_row = (1, "v", "books", "en", 9, 9)
    df = spark.createDataFrame(
        [(1, "v", "web", "en", 3, 3), retained_row, retained_row, *null_id_rows],
        COUNTS_SCHEMA,
    )
    ledger = TokenLedger(spark, tmp_path)
    ledger.commit("only", with_conflicting_columns(df))
    assert collect_sorted_rows(ledger.totals()) == reference_totals(
        [retained_row, *null_id_rows]
    )


def test_commit_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    rows = [(None, "v", "web", "en", 7, 7)]
    batch = spark.createDataFrame(rows, COUNTS_SCHEMA)
    ledger = TokenLedger(spark, tmp_path)

    def fail_write(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(token_counts, "write_blocks", fail_write)
        ledger.commit("a", batch)
    assert ledger.totals().count() == 0
    assert ledger.commit("a", batch)
    assert ledger.commit("empty", batch.limit(0))
    assert not TokenLedger(spark, tmp_path).commit("a", batch)
    assert collect_sorted_rows(ledger.totals()) == reference_totals(rows)
