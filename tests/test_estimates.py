"""Test approximate and heuristic queries against reference results and error tolerances."""

import statistics
from collections import defaultdict

import pytest

from mensario import Tables
from mensario.consumer.tables import build_family_table
from mensario.consumer.values import estimate_distinct_counts
from mensario.queries.catalog import portal_catalog_refresh
from mensario.queries.planning import upload_size_forecast
from mensario.queries.sources import approx_line_size_quantiles
from tests.support.compare import assert_same_rows
from tests.support.plain_mirror import get_reference_mirror


def test_distinct_count_estimates_are_accurate_at_high_cardinality(spark):
    rows = spark.range(400_000).selectExpr(
        "concat('data/f', id % 2, '/2024-01.parquet') AS file_path",
        "array(named_struct('name', 'id', 'value', string(id DIV 2))) AS cells",
    )
    families = spark.range(2).selectExpr("concat('f', id) AS family_key")
    estimates = [
        row.approx_distinct
        for row in estimate_distinct_counts(families, rows).collect()
    ]
    assert estimates == pytest.approx([200_000] * 3, rel=0.03)


def test_line_size_quantiles_are_exact(spark, tables_folder):
    mirror = get_reference_mirror(tables_folder)
    sizes_by_family = defaultdict(list)
    for month in mirror.months:
        if month.source and month.source.kind == "text":
            for line in mirror.lines.get(month.file_id, []):
                sizes_by_family[month.family_key].append(len(line.raw_bytes))
    assert_same_rows(
        approx_line_size_quantiles(spark, tables_folder),
        (
            (
                family,
                len(sizes),
                *(
                    sorted(sizes)[(p * len(sizes) - 1) // 100]
                    for p in (100, 50, 90, 99)
                ),
            )
            for family, sizes in sizes_by_family.items()
        ),
    )


def test_forecast_is_accurate_on_holdout_and_deterministic(
    spark, sample_tables, configure
):
    forecast = upload_size_forecast(spark, sample_tables).collect()
    errors = [
        abs(r.predicted_bytes / r.actual_bytes - 1) for r in forecast if r.actual_bytes
    ]
    assert len(errors) >= 10
    assert statistics.median(errors) < 0.15

    configure("spark.sql.adaptive.enabled", "false")
    assert_same_rows(upload_size_forecast(spark, sample_tables), forecast)


def test_forecast_covers_all_cached_months_without_training_data(spark, odd_tables):
    forecast = upload_size_forecast(spark, odd_tables)
    months = [
        m
        for m in get_reference_mirror(odd_tables).months
        if m.cached and m.period >= "2026-01"
    ]
    assert_same_rows(
        forecast.selectExpr(
            "family_key", "period", "source_bytes", "predicted_bytes > 0"
        ),
        ((*month.pair, len(month.cached.content), True) for month in months),
    )


def test_catalog_refresh_infers_periods_from_resource_names(spark, sample_tables):
    refreshed = portal_catalog_refresh(spark, sample_tables)
    assert_same_rows(
        refreshed.filter("chosen").select(
            "family_key", "period", "resource_id", "change"
        ),
        (
            (*m.pair, m.resource_id, "unchanged")
            for m in get_reference_mirror(sample_tables).months
        ),
    )


def test_catalog_refresh_reports_name_and_period_mismatches(spark, odd_tables):
    changed = portal_catalog_refresh(spark, odd_tables).filter("change <> 'unchanged'")
    assert_same_rows(
        changed.select(
            "family_key", "resource_name", "period", "previous_period", "change"
        ),
        [
            ("ç ã:*", "Edição março de 2025", "2025-03", "2026-05", "period_changed"),
            ("ç ã:*", "_1/2 [x] 100%", None, "2026-05", "period_lost"),
            ("stranger", "Dados 2026-01", None, "2026-01", "dropped"),
        ],
    )


def test_family_table_has_all_columns_in_first_seen_order(spark, odd_tables):
    tables = Tables(spark, odd_tables)
    table = build_family_table(tables.families, tables.read("published_rows"), "state")
    names = table.columns[3:]
    assert names == [
        "periodo_referencia",
        "categoria",
        "valor",
        "Valor",
        "x",
        "b",
        "a",
        "😀",
    ]
    published = get_reference_mirror(odd_tables).held_rows().items()
    assert_same_rows(
        table.drop("row_no"),
        (
            (*key, *map(row.get, names))
            for key, rows in published
            if "state" in key
            for row in rows
        ),
    )
