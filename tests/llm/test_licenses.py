import math
import textwrap
from collections import Counter

from mensario.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from mensario.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.corpus import prose, with_conflicting_columns

FILES_SCHEMA = "doc_id long, path string, text string"


def get_license_text(name):
    return max((text for key, text in TEMPLATES if key == name), key=len)


def as_comment(text):
    return textwrap.indent(textwrap.fill(text, 64), "# ")


MIT_FILE = "MIT License\n\nCopyright (c) 2020 Some One\n\n" + get_license_text("MIT")
LONG_TEXT = prose(0, words=60_000) + "\nLicensed under CC BY-NC 4.0."
TWO_NOTICES = "© 2019 Firm. All rights reserved.\nLicensed under the MIT License."

# Synthetic file tree: path, text, and the expected license, basis and evidence path.
FILE_TREE_CASES = [
    ("a/LICENSE", MIT_FILE, "MIT", "license_file", None),
    ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("./a//deep/er/empty.py", "", "MIT", "inherited", "a/LICENSE"),
    ("a/deep/null.py", None, "MIT", "inherited", "a/LICENSE"),
    ("a/license.py", "import os", "MIT", "inherited", "a/LICENSE"),
    (
        "a/own.py",
        as_comment(get_license_text("Apache-2.0")) + "\nx = 1",
        "Apache-2.0",
        "header",
        None,
    ),
    ("a/lib/COPYING", get_license_text("GPL-2.0"), "GPL-2.0", "license_file", None),
    ("a/lib/x/y.c", "int y;", "GPL-2.0", "inherited", "a/lib/COPYING"),
    ("a/library/z.c", "int z;", "MIT", "inherited", "a/LICENSE"),
    ("a/odd/LICENSE.txt", "Ask us first.", UNRECOGNIZED, "license_file", None),
    ("a/odd/file", "text", UNRECOGNIZED, "inherited", "a/odd/LICENSE.txt"),
    (
        "b/two.c",
        as_comment(get_license_text("BSD-2-Clause")),
        "BSD-2-Clause",
        "header",
        None,
    ),
    (
        "b/three.c",
        as_comment(get_license_text("BSD-3-Clause")),
        "BSD-3-Clause",
        "header",
        None,
    ),
    ("b/gnu.c", as_comment(get_license_text("LGPL-2.1")), "LGPL-2.1", "header", None),
    ("b/tag.rs", "// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "header", None),
    ("b/long", LONG_TEXT, "CC-BY-NC-4.0", "header", None),
    ("b/both", TWO_NOTICES, "MIT", "header", None),
    (
        "b/closed",
        "Copyright 2019 Firm Ltd. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "header",
        None,
    ),
    (
        "b/story",
        "She lost the driving license of her brother on a boat.",
        None,
        None,
        None,
    ),
    ("c/LICENSE-ONE", get_license_text("MIT"), "MIT", "license_file", None),
    ("c/LICENSE-TWO", get_license_text("ISC"), "ISC", "license_file", None),
    ("c/tie", "", "ISC", "inherited", "c/LICENSE-TWO"),
    (None, "Released under the MIT License.", "MIT", "header", None),
    (None, None, None, None, None),
]


def test_resolves_license_from_own_notice_or_nearest_license_file(spark):
    files_df = spark.createDataFrame(
        [(i, *case[:2]) for i, case in enumerate(FILE_TREE_CASES)], FILES_SCHEMA
    )
    actual = (
        scan_licenses(with_conflicting_columns(files_df)).orderBy("doc_id").collect()
    )
    expected = [
        (path, name, basis, basis and (evidence or path))
        for path, _, name, basis, evidence in FILE_TREE_CASES
    ]
    assert [row[1:5] for row in actual] == expected


def test_detects_short_notice_in_surrounding_text(spark):
    before, after = (prose(seed, words=150, per_line=150) for seed in (1, 2))
    texts = [
        f"{before} Released under the MIT License. {after}",
        f"Reliable {before[:-1]}\nReleased under the MIT License\nDistribution {after}",
        f"{before} Released under the MIT\nLicense. {after}",
        f"{before[:-1]}\nReleased under the MIT License. {after}",
        f"{before} We had permission. She lost the license. {after}",
    ]
    files_df = spark.createDataFrame(
        [(i, f"{i}.txt", text) for i, text in enumerate(texts)], FILES_SCHEMA
    )
    actual = (
        scan_licenses(files_df)
        .orderBy("doc_id")
        .select("license", "similarity")
        .collect()
    )
    assert actual == [*[("MIT", 1.0)] * 4, (None, None)]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("X", "free license for all for ever"), ("Y", "paid license for some")]
    text = "a free license for all friends"

    def count_terms(words):
        words = words.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(words):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        return {
            term: (1 + math.log(count)) * (1 + math.log(2 / doc_freq.get(term, 2)))
            for term, count in count_terms(words).items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates[0][1])
    dot_product = sum(
        weight * template_vector.get(term, 0) for term, weight in text_vector.items()
    )
    cosine = (
        dot_product
        / math.hypot(*text_vector.values())
        / math.hypot(*template_vector.values())
    )
    inheriting_files = [(None, f"top/{i}", "") for i in range(300)]
    result_df = scan_licenses(
        spark.createDataFrame([(1, "LICENSE", text), *inheriting_files], FILES_SCHEMA),
        templates,
    )
    assert (
        result_df.select("license", "similarity").collect()
        == [("X", round(cosine, 6))] * 301
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).count() == 0
