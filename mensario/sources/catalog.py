"""Resolve the portal's resource listing into the months a mirror processes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mensario.functions.keys import entry_key, key_path, parse_entry_key, path_key
from mensario.functions.urls import cache_name, cache_path
from mensario.schemas import MONTH


def known(rows: DataFrame, families: DataFrame) -> DataFrame:
    """Return the rows whose ``family_key`` exists in ``families``."""
    return rows.join(families.select("family_key"), "family_key", "left_semi")


def data_paths(rows: DataFrame, families: DataFrame) -> DataFrame:
    """Parse ``file_path`` into entry key, family and period; keep valid paths of known families."""
    keyed = rows.withColumn("entry_key", path_key("file_path"))
    return known(keyed.withColumns(parse_entry_key()), families)


@dataclass(frozen=True)
class Catalog:
    """The known ``families`` and the ``resources`` that the portal lists."""

    families: DataFrame
    resources: DataFrame

    @property
    def claims(self) -> DataFrame:
        """Resources with a non-null period, including those of unknown families.

        These may be skewed by family, so aggregate them before applying :func:`known`.
        """
        return self.resources.filter("period IS NOT NULL")

    @cached_property
    def months(self) -> DataFrame:
        """The latest resource per family and period, with its derived key, cache name and paths.

        Deduplicates by latest ``listed_at``, breaking ties by greatest ``resource_id``. This is a
        plain aggregation, so it combines map-side and also works on a stream of resources.
        """
        latest_expr = (
            "max(struct(listed_at, resource_id, resource_name, url, declared_format))"
        )
        return (
            self.claims.groupBy(MONTH)
            .agg(expr(f"{latest_expr} AS winner"))
            .transform(known, self.families)
            .selectExpr(*MONTH, "winner.*")
            .withColumns({"entry_key": entry_key(*MONTH), "cache_name": cache_name()})
            .withColumns(
                {
                    "file_path": key_path("entry_key"),
                    "cache_path": cache_path("cache_name"),
                }
            )
        )
