import os
import random

import pytest
from pyspark.sql.functions import col, lit

from mensario.llm import fingerprints
from mensario.llm.fingerprints import (
    longest_common_extensions,
    compare_texts,
    fingerprint_documents,
    span_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def plain_fingerprint(text):
    hex_digest = ""
    for base, prime in zip(fingerprints._BASES, fingerprints._PRIMES):
        hash_value = 0
        for character in reversed(text or ""):
            hash_value = (hash_value * base + ord(character) + 1) % prime
        hex_digest += f"{hash_value * base % prime:08x}"
    return hex_digest


def test_fingerprints_match_polynomial_hash_of_full_text(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "fingerprint", lit(7)
    )
    result_df = fingerprint_documents(docs_df)
    assert result_df.columns == docs_df.columns
    assert [row.fingerprint for row in result_df.collect()] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_thue_morse_strings_do_not_collide(spark):
    parity = [i.bit_count() % 2 for i in range(4096)]
    texts = ["".join(letters[bit] for bit in parity) for letters in ("ab", "ba")]
    first, second = fingerprint_documents(documents(spark, texts)).collect()
    assert first.fingerprint != second.fingerprint


def test_span_fingerprint_matches_substring_fingerprint(spark):
    text = "😀" + prose(2, words=2000)
    rng = random.Random(0)
    spans = [(rng.randrange(len(text)), rng.randrange(5000)) for _ in range(30)]
    edge_case_spans = {
        (-5, 3): text[:3],
        (10**9, 1): "",
        (None, 2): text[:2],
        (4, None): "",
        None: "",
    }
    rows = [(text, [*spans, *edge_case_spans]), (None, [(0, 1)]), ("x", None)]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, length: int>>"
    )
    actual = [
        row[0] for row in df.select(span_fingerprints("text", col("spans"))).collect()
    ]
    substrings = [text[start : start + length] for start, length in spans] + list(
        edge_case_spans.values()
    )
    assert actual == [
        list(map(plain_fingerprint, substrings)),
        [plain_fingerprint("")],
        [],
    ]


def test_longest_common_extensions_match_naive_comparison(spark):
    rng = random.Random(1)
    left, right = ("".join(rng.choices("aé", [200, 1], k=6000)) for _ in range(2))
    offsets = [(rng.randrange(6100), rng.randrange(6100)) for _ in range(200)]
    df = spark.createDataFrame(
        [(left, right, offsets), (None, right, [(0, 0)])],
        "left string, right string, places array<struct<a: long, b: long>>",
    )
    actual = df.select(
        longest_common_extensions("left", "right", col("places"))
    ).collect()
    assert actual[0][0] == [
        len(os.path.commonprefix([left[a:], right[b:]])) for a, b in offsets
    ]
    assert actual[1][0] == [0]


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    long_text = prose(3, words=50_000)
    cases = [
        (None, "", 0, 0, 1.0),
        ("abc", None, 0, 0, 0.0),
        ("abcdef", "abcdef", 6, 0, 1.0),
        ("abcdef", "abXdef", 2, 3, 5 / 6),
        ("aaaa", "aa", 2, 0, 0.5),
        (
            long_text,
            long_text[:-10] + "#" + long_text[-9:],
            len(long_text) - 10,
            9,
            1 - 1 / len(long_text),
        ),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    actual = df.select(compare_texts("a", other="b").alias("found")).collect()
    for (a, b, *expected), (row,) in zip(cases, actual, strict=True):
        assert row.fingerprint == plain_fingerprint(a)
        assert row.other.fingerprint == plain_fingerprint(b)
        assert list(row.other[1:]) == pytest.approx(expected, abs=1e-12)


def test_similarity_counts_matches_between_scattered_edits(spark):
    text = prose(4, words=400)[:1000]
    other = prose(5, words=400)[:1000]
    cases = [
        (text, "#" + text[1:500] + "😀" + text[501:-1] + "#", 0.997),
        (text, "#" + text[:300] + text[310:-1] + "#", 0.989),
        (text, text[500:] + text[:500], 0.999),
        (text, f"#{text[100:116]}#{text[200:215]}#", 0.016),
        (text, f"#{text[100:199]}" * 9 + "#", 0.099),
        (text, f"#{other}#", 0.0),
        (other, f"#{text}#", 0.0),
    ]
    cases += [(b, a, similarity) for a, b, similarity in cases]
    df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    actual = df.select(compare_texts("a", other="b")["other"]["likeness"]).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [case[2] for case in cases], abs=1e-12
    )
