"""The dataset card: an index of the repository for consumers, with one config per family."""

import json
from collections.abc import Sequence

import yaml
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, explode, expr, format_string, lit

from mensario.conventions import MANIFEST_FILE, PERIOD_COLUMN
from mensario.functions.json_text import to_json_string
from mensario.functions.keys import key_family
from mensario.storage.files import exists, open_file
from mensario.storage.scratch import stage
from mensario.storage.text_file import write_document

_INTRODUCTION = f"""---

# Monthly open datasets as Parquet

Each family is a table of its own, with one file per month: `data/<family>/*.parquet`.

Every column is text, so that codes keep their leading zeros. `{PERIOD_COLUMN}` is added by the
conversion and holds the month. Columns change over time: match them by name.

`{MANIFEST_FILE}` names the source of every month by its SHA-256. Entries marked `adopted` were
recorded after their upload, and their rows were not counted.

| Family | Title |
| --- | --- |"""


def build_dataset_index(families: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per known family with entries, or all known families if none has any."""
    totals = entries.groupBy(key_family("entry_key").alias("family_key")).agg(
        expr("count(*) AS entries"),
        expr("count_if(adopted) AS adopted_entries"),
        expr("sum(row_count) AS known_rows"),
        expr("sum(parquet_bytes) AS known_bytes"),
    )
    configs = families.selectExpr(
        "family_key",
        "coalesce(title, family_key) AS title",
        "concat('data/', family_key, '/*.parquet') AS data_glob",
        "'train' AS split_name",
    )
    index_df = stage(configs.join(totals, "family_key", "left").fillna(0), "index")
    published_df = index_df.filter("entries > 0")
    return index_df if published_df.isEmpty() else published_df


def write_card(
    index_df: DataFrame,
    location: str,
    *,
    update: bool = False,
    language: Sequence[str] | None = None,
    license: str | None = None,
) -> None:
    """Write the card for a :func:`build_dataset_index` result, with optional language and license.

    An existing card may have been edited by hand, so it is kept unless ``update`` is set.
    """
    if exists(location) and not update:
        return
    config_yaml = format_string(
        "- config_name: %s\n  data_files:\n  - split: %s\n    path: %s",
        to_json_string("family_key"),
        "split_name",
        to_json_string("data_glob"),
    )
    family, title = (
        expr(rf"replace(regexp_replace({name}, r'\R', ' '), '|', r'\|')")
        for name in ("family_key", "title")
    )
    sections = create_map(
        lit(1), config_yaml, lit(3), format_string("| `%s` | %s |", family, title)
    )
    introduction_df = index_df.sparkSession.sql(
        "SELECT '' AS family_key, 2 AS section, ? AS text", [_INTRODUCTION]
    )
    sections_df = index_df.select(
        "family_key", explode(sections).alias("section", "text")
    )
    metadata = {"language": list(language or ()), "license": license}
    metadata_yaml = "".join(
        f"{name}: {json.dumps(value)}\n" for name, value in metadata.items() if value
    )
    write_document(
        sections_df.unionByName(introduction_df)
        .orderBy("section", "family_key")
        .select("text"),
        location,
        head=f"---\n{metadata_yaml}configs:\n",
        separator="\n",
        tail="\n",
    )


def read_front_matter(location: str) -> dict:
    """Parse the YAML front matter of a dataset card."""
    with open_file(location) as stream:
        return next(yaml.safe_load_all(stream))
