"""Small synthetic corpora for the tests."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "id",
    "count",
    "size",
    "lines",
    "deleted",
    "identity",
    "position",
    "a.b",
)


def prose(seed: int, words: int = 60, per_line: int = 12) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    tokens = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(words)]
    lines = (
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )
    return "\n".join(line.capitalize() + "." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "It's  spaced\tout \r\n  and\x0bbroken\x1cup\xa0 too \x85",
    "Ünïcödé ÉÀ 日本語のテキスト 😀😀 \U0010ffff",
    "nul\x00byte",
    "a <|endoftext|> b<s>c</s>",
    "same text twice",
    "same text twice",
    prose(1, words=40_000),
]


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    rows = zip(
        ids, texts, ["en"] * len(texts), sources or ["web"] * len(texts), strict=True
    )
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
