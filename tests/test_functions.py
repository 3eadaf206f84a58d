"""Table-driven tests for column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from mensario import RunOptions, UsageError
from mensario.functions import keys, periods, urls
from mensario.functions.amounts import parse_amount
from tests.support import expected
from tests.support.plain_mirror import get_reference_mirror

CASES = {
    keys.key_family: {"f/2024-06": "f", "f/a/b": "f", "f": "f", "/x": ""},
    keys.key_period: {"f/2024-06": "2024-06", "f/a/b": "a/b", "f": "", "f/": ""},
    keys.key_path: {"f/2024-06": "data/f/2024-06.parquet"},
    keys.path_key: {
        "data/f/2024-06.parquet": "f/2024-06",
        "data/f/.parquet": "f/",
        "data/f/x/y.parquet": None,
        "data/f.parquet": None,
        "data/f/x.parquet\n": None,
        "manifest.json": None,
    },
    urls.url_extension: {"h://a.b/c.tar.GZ?v=1.2": ".GZ", "h://a.b/c": "", "c.": "."},
    urls.url_folder: {"h://a/b/c?d=/e": "h://a/b/", "c?d=/e": ""},
    periods.normalize_period: {
        "2024-6": "2024-06",
        "2024-12": "2024-12",
        "2024-13": None,
    },
    periods.stamped_period: {
        "D_202406.csv": "2024-06",
        "D_072024.csv": "2024-07",
        "D_20240601.csv": None,
        "D_199912_202406.csv": None,
    },
    periods.named_period: {
        "Perfil das Unidades Junho 2024": "2024-06",
        "atualização junho/2023": "2023-06",
        "Jul/2025": "2025-07",
        "Dados SET-2025": "2025-09",
        "dados_dez_2021.csv": "2021-12",
        "Edição MARÇO de 2025": "2025-03",
        "marc\u0327o 2025": "2025-03",
        "Outorgas maiores, maio 2026": "2026-05",
        "Competência 06/2024": "2024-06",
        "Extração 2024-06": "2024-06",
        "Layout 2024": None,
        "Junho 20245": None,
        "Glossário dos campos": None,
    },
    parse_amount: {
        "1.234,56": Decimal("1234.56"),
        " -0,05 ": Decimal("-0.05"),
        "12.34,56": None,
        "1234.56": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    inputs = spark.range(1).select(explode(lit(list(CASES[function]))).alias("text"))
    assert (
        dict(inputs.select("text", function(col("text"))).collect()) == CASES[function]
    )


def test_run_options_match_run_request_validation(odd_tables):
    mirror = get_reference_mirror(odd_tables)
    expected_by_id = {
        row[0]: row[1:] for row in expected.run_request_validation(mirror)
    }
    for request in mirror.table("run_requests"):
        error, _, mode, families, periods, *rest = expected_by_id[request.request_id]
        kwargs = {
            name.removeprefix("opt_"): value for name, value in vars(request).items()
        }
        del kwargs["request_id"], kwargs["requested_at"]
        if error is None:
            options = RunOptions(**kwargs)
            assert (options.mode, list(options.families)) == (mode, families or [])
            assert list(options.periods) == (periods or [])
            assert [
                options.uses_repository,
                options.upload_limit,
                options.commit_size,
            ] == rest
        elif error != "unknown_family":
            with pytest.raises(UsageError) as exc_info:
                RunOptions(**kwargs)
            assert exc_info.value.code == error
