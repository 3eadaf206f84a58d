import os

import numpy as np
import pyarrow as pa
import pytest

from mensario.llm import words
from mensario.llm.words import TOKEN_IDS_TYPE, WordCache, broadcast_tokenizer


@pytest.mark.parametrize(
    "room, again", [(9999, []), (99, [" b"]), (0, ["a", "a", " b"])]
)
def test_full_cache_evicts_words_that_were_not_reused(monkeypatch, room, again):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", room)
    word_boundaries = np.zeros((256, 256), bool)
    word_boundaries[:, ord(" ")] = True
    cache = WordCache(word_boundaries)
    cache_misses = []

    def encode_words(uncached):
        cache_misses.extend(uncached.to_pylist())
        return pa.array(
            [list(word.encode()) for word in uncached.to_pylist()], TOKEN_IDS_TYPE
        )

    for texts in (["a b b", ""], ["a " + "c" * 99, "a"], [], ["a b"]):
        expected = [list(text.encode()) for text in texts]
        assert cache.encode(pa.array(texts), encode_words).to_pylist() == expected
    assert [
        word for i, word in enumerate(cache_misses) if word in cache_misses[:i]
    ] == again


def test_worker_reuses_broadcast_tokenizer_across_tasks(spark):
    class CallCounter:
        calls = 0

    broadcast = broadcast_tokenizer(spark, CallCounter())

    def count_calls(batches):
        for _ in batches:
            broadcast.value.calls += 1
            yield pa.record_batch(
                {"worker": [os.getpid()], "calls": [broadcast.value.calls]}
            )

    num_tasks = 4 * os.cpu_count()
    calls_df = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        count_calls, "worker long, calls long"
    )
    rows = calls_df.collect()
    assert len(set(rows)) == num_tasks and max(row.calls for row in rows) > 1
