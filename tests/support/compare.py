"""Compare results as multisets of rows."""

from collections import Counter


def assert_same_rows(df, expected):
    actual = Counter(map(_to_hashable, df.collect()))
    expected = Counter(map(_to_hashable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        raise AssertionError(
            f"{df.columns}\n{len(unexpected)} unexpected: {str(unexpected[:4])[:900]}"
            f"\n{len(missing)} missing: {str(missing[:4])[:900]}"
        )


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value
