"""Test that monthly files are written and read with minimal data movement."""

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import concat, transform, when

from mensario.consumer.by_card import summarize_card_configs
from mensario.conventions import PERIOD_COLUMN
from mensario.functions.delimited import split_fields
from mensario.functions.fields import split_records
from mensario.schemas import TABLES
from mensario.settings import PART_BYTES
from mensario.storage.month_files import write_rows
from tests.support.compare import assert_same_rows
from tests.support.site import write


def test_write_rows_preserves_order_without_staging_rows(
    spark, tmp_path, configure, saved_frames
):
    configure(PART_BYTES.name, 200)
    values = [None, "", *map(str, range(300))]
    rows = [
        ("data/a/1.parquet", (n - 50) * 100, [("v", value)])
        for n, value in enumerate(values)
    ]
    rows += [("data/a/2.parquet", 1, []), ("data/../3.parquet", 1, [("v", "outside")])]
    written = write_rows(
        spark.createDataFrame(rows[::-1], TABLES["published_rows"]), str(tmp_path)
    )

    assert_same_rows(
        written.select("entry_key", "row_count"), [("a/1", 302), ("a/2", 1)]
    )
    month_file = pq.ParquetFile(tmp_path / "data/a/1.parquet")
    assert (
        month_file.read()["v"].to_pylist() == values and month_file.num_row_groups > 3
    )
    assert pq.read_table(tmp_path / "data/a/2.parquet").to_pylist() == [
        {PERIOD_COLUMN: None}
    ]
    assert max(df.count() for df in saved_frames) < 50


def test_card_summary_aggregates_values_at_read_time(spark, tmp_path, capsys):
    card = (
        b"---\nconfigs:\n- config_name: a\n  data_files:\n  - path: data/a/*.parquet\n"
    )
    write(tmp_path / "README.md", card)
    (tmp_path / "data/a").mkdir(parents=True)
    months = [
        {"v": ["ação", None, "", "xy"], PERIOD_COLUMN: ["p", "q", "p", None]},
        {"number": [123, None]},
        {PERIOD_COLUMN: ["q"]},
    ]
    for index, columns in enumerate(months):
        pq.write_table(pa.table(columns), tmp_path / f"data/a/{index}.parquet")

    summary = summarize_card_configs(spark, tmp_path).drop(
        "config_name", "language", "license"
    )
    assert_same_rows(summary, [("p", 2, 2, 4), ("q", 2, 0, 0), ("", 3, 2, 5)])
    summary.explain("formatted")
    assert "row_values" not in capsys.readouterr().out


def test_split_records_matches_split_fields(spark):
    texts = (
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('";,é', repeat=size)
    )
    pairs = [(text, sep) for text in texts if text.count('"') % 2 == 0 for sep in ";,"]
    fields = transform(split_fields("text"), lambda field: when(field != "", field))
    df = spark.createDataFrame(pairs, "text string, separator string")
    records, expected = zip(*df.select(concat("separator", "text"), fields).collect())

    actual = split_records(
        pa.array([";left out", None, ';"open', *records])[1:]
    ).to_pylist()
    assert actual == [[None], ['"open'], *expected]
