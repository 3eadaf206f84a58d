"""Predict a month's Parquet size from its source size, without converting it.

Parquet size is modelled as a fixed overhead plus a fraction of the source bytes. Separate linear
models are fitted for uncompressed and compressed sources by least squares on relative errors,
then scaled by a per-family correction factor based on observed compression. Sums use decimals so
that the model is deterministic regardless of partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offset added to source bytes when computing ratios; roughly where overhead equals data size.
_PIVOT_BYTES = 8192
# Ratio of Parquet size to offset source size: the default without training data, and fit bounds.
_PRIOR_RATIO = 0.5
_LEAST_RATIO = 0.01
_GREATEST_RATIO = 20


def forecast_sizes(training: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``predicted_bytes`` to ``months``, fitting on the ``actual_bytes`` of ``training``.

    Both DataFrames must have ``family_key``, ``packed`` and ``source_bytes``.
    """
    models = _fit_linear_models(training)
    # The median is robust to outliers; the factor shrinks towards 1 for families with few months.
    correction_expr = (
        "pow(median(actual_bytes / predicted_bytes), count(*) / (count(*) + 1))"
    )
    corrections = (
        _predict(training, models)
        .groupBy("family_key", "packed")
        .agg(F.expr(f"{correction_expr} AS correction"))
    )
    return (
        _predict(months, models)
        .join(corrections, ["family_key", "packed"], "left")
        .selectExpr(
            *months.columns,
            "predicted_bytes * coalesce(correction, 1) AS predicted_bytes",
        )
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Return one row with the count of months of known size and their median relative error."""
    return forecast.selectExpr(
        "count(actual_bytes) AS labelled_months",
        "percentile_approx(abs(predicted_bytes - actual_bytes) / actual_bytes, 0.5)"
        " AS median_relative_error",
    )


def _with_size_features(months: DataFrame) -> DataFrame:
    """Add ``scale`` and ``smallness``, which ranges from 0 (huge source) to 1 (empty source)."""
    scale_expr = f"(source_bytes + {_PIVOT_BYTES})"
    return months.selectExpr(
        "*", f"{scale_expr} AS scale", f"{_PIVOT_BYTES} / {scale_expr} AS smallness"
    )


def _fit_linear_models(training: DataFrame) -> DataFrame:
    """Fit the size ratio linearly on ``smallness`` and return endpoints ``huge`` and ``empty``."""
    moments = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    endpoints = {"huge": "y - slope * x", "empty": "y + slope * (1 - x)"}
    ratio_expr = f"least(actual_bytes / scale, {_GREATEST_RATIO})"
    return (
        _with_size_features(training)
        .selectExpr("packed", "smallness AS x", f"{ratio_expr} AS y")
        .groupBy("packed")
        .agg(
            *(
                F.expr(
                    f"double(sum(CAST({term} AS decimal(18, 12)))) / count(*) AS {name}"
                )
                for name, term in moments.items()
            )
        )
        .selectExpr("*", "(xy - x * y) / (xx - x * x + 1e-3) AS slope")
        .selectExpr(
            "packed",
            *(
                f"greatest({expr}, {_LEAST_RATIO}) AS {name}"
                for name, expr in endpoints.items()
            ),
        )
    )


def _predict(months: DataFrame, models: DataFrame) -> DataFrame:
    ratio_expr = f"coalesce(huge + (empty - huge) * smallness, {_PRIOR_RATIO})"
    return (
        _with_size_features(months)
        .join(models, "packed", "left")
        .selectExpr(*months.columns, f"scale * {ratio_expr} AS predicted_bytes")
    )
