import random
import re

import numpy as np
import pytest
import xxhash

from mensario.llm.components import connected_components
from mensario.llm.gray_index import GrayIndex
from mensario.llm.queries import read_table, simhash_groups
from mensario.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from mensario.llm.skew import salted_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance=3
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            for candidate, fingerprint in fingerprints.items():
                within_distance = (
                    fingerprints[node] ^ fingerprint
                ).bit_count() <= max_distance
                if within_distance and candidate not in components:
                    components[candidate] = root
                    queue.append(candidate)
    return components


def make_near_duplicate_fingerprints(seed, count, bits):
    """Generate fingerprints by flipping up to six of the given bits in an earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(bits, rng.randrange(7))
        fingerprints.append(
            rng.choice(fingerprints[-20:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


def test_index_finds_exactly_the_pairs_within_hamming_distance():
    fingerprints = np.unique(
        np.array(make_near_duplicate_fingerprints(0, 700, range(64)), np.uint64)
    )
    actual = {
        pair
        for batch in GrayIndex(fingerprints).matches(4)
        for pair in zip(*map(list, batch))
    }
    within_distance = np.tril(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, -1
    )
    assert actual == set(zip(*np.nonzero(within_distance)))


@pytest.mark.parametrize(
    ("bits", "max_distance", "page_size"),
    [
        (range(64), 3, 2**17),
        (range(20, 48), 3, 16),
        (range(64), 5, 50),
        (range(64), 0, 50),
    ],
)
def test_groups_match_brute_force(spark, bits, max_distance, page_size):
    fingerprints = dict(enumerate(make_near_duplicate_fingerprints(1, 400, bits)))
    signed = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    df = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    groups = group_fingerprints(
        df, max_distance=max_distance, page_size=page_size
    ).collect()
    actual = {row.doc_id: row.component_id for row in groups}
    assert actual == reference_components(fingerprints, max_distance)


def test_edge_case_fingerprints_and_groups_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "nameless"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    groups = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids))
    ).collect()
    fingerprints = dict(enumerate(map(plain_simhash, EDGE_CASE_TEXTS)))
    components = reference_components(fingerprints)
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id in sorted(ids[:-1])
    ]


def test_deduplication_keeps_first_document_per_group(spark):
    text = prose(5, words=3000)
    texts = [prose(6), text, *[text.upper()] * 200, text + " more", prose(7)]
    docs = with_conflicting_columns(documents(spark, texts, [*range(203), None]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert {row.doc_id for row in deduplicated.collect()} == {0, 1, None}


def test_deduplication_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    first, second, third = map(prose, range(3))
    rows = [
        (1, first),
        (1, first),
        (1, first.upper()),
        (2, first),
        (2, second),
        (3, second),
    ]
    rows += [(4, None), (4, None), (4, third), (5, third), (5, third), (None, first)]
    docs = with_conflicting_columns(documents(spark, *reversed(list(zip(*rows)))))
    deduplicated = drop_near_duplicates(
        docs.selectExpr("*", "map(1, 2) AS fingerprint")
    )
    assert deduplicated.columns == [*docs.columns, "fingerprint"]
    expected = [(1, first.upper()), (2, second), (4, third), (4, None), (None, first)]
    assert sorted((row[:2] for row in deduplicated.collect()), key=repr) == expected


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_sample_document_groups_match_reference(spark, sample_tables):
    docs = read_table(spark, sample_tables, "documents").collect()
    fingerprints = {row.doc_id: plain_simhash(row.text) for row in docs}
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in reference_components(fingerprints).items()
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample_tables).collect())) == sorted(
        expected
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (5, 5),
        (None, 1),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined = salted_join(skewed_df, lookup_df, "key", ["id"], "left")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts = (
        joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1500
