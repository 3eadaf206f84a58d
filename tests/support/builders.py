"""Build small source files and table directories for tests."""

import hashlib
import io
import random
import re
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from mensario.conventions import RECIPE
from mensario.schemas import TABLES

_CELLS_TYPE = "array<struct<name: string, value: string>>"
_FILES_TYPE = "array<struct<name: string, size_bytes: bigint>>"
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    _CELLS_TYPE: pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
    _FILES_TYPE: pa.list_(
        pa.struct([("name", pa.string()), ("size_bytes", pa.int64())])
    ),
}


def digest(content):
    return "sha256:" + hashlib.sha256(content).hexdigest()


def day(day_of_month):
    return datetime(2026, 9, day_of_month)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_workbook(rows, *, shared=True):
    """Build an XLSX workbook from rows of strings and numbers, omitting cells that are None."""
    shared_strings = []

    def render_cell(address, value):
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def to_column_letters(i):
        return (to_column_letters(i // 26 - 1) if i >= 26 else "") + chr(
            ord("A") + i % 26
        )

    sheet_rows = "".join(
        "<row>"
        + "".join(
            render_cell(f"{to_column_letters(i)}{n}", v) for i, v in enumerate(row)
        )
        + "</row>"
        for n, row in enumerate(rows, 1)
    )
    return make_workbook_from_xml(sheet_rows, "".join(shared_strings))


def make_workbook_from_xml(sheet_rows, shared_strings=None):
    members = {
        "xl/workbook.xml": "<workbook/>",
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="urn:test"><sheetData>{sheet_rows}</sheetData></worksheet>'
        ),
    }
    if shared_strings is not None:
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="urn:test">{shared_strings}</sst>'
        )
    return make_zip(members)


def make_arrow_table(table_name, rows):
    columns = re.findall(
        rf"(\w+) ({_CELLS_TYPE}|{_FILES_TYPE}|[\w<>]+)", TABLES[table_name]
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


class PortalBuilder:
    """Build a directory of test tables with non-contiguous line numbers and shuffled rows."""

    def __init__(self, *families):
        self.rows = {name: [] for name in TABLES}
        self._saved = dict.fromkeys(TABLES, 0)
        self._writes = 0
        for family in families:
            self.add("dataset_families", family, family.title(), [f"{family}-pkg"])

    def add(self, table_name, *row):
        self.rows[table_name].append(row)

    def file(self, uri, content):
        file_id = 2**40 + len(self.rows["source_files"])
        self.add("source_files", file_id, uri, day(1))
        for i, line in enumerate(io.BytesIO(content).readlines()):
            self.add("source_lines", file_id, i * (1 + file_id % 3) + file_id % 5, line)
        return file_id

    def month(self, key, content=None, *, cached=True, listed=1, **overrides):
        """Add a catalog resource for ``family/period`` and return its cache name."""
        family, period = key.split("/")
        resource_id = overrides.get("id", f"r{len(self.rows['catalog_resources']):03d}")
        name = overrides.get("name", f"Dados {period}")
        url = overrides.get(
            "url", f"https://portal.test/{family}/D_{period.replace('-', '')}.csv"
        )
        declared_format = overrides.get("declared", "CSV")
        row = (
            resource_id,
            family,
            period or None,
            name,
            url,
            declared_format,
            f"{family}-pkg",
        )
        self.add("catalog_resources", *row, day(listed))
        cache_name = f"{family}/{resource_id}__{name}{get_extension(url)}"
        if content is not None:
            self.file(f"files/{cache_name}" if cached else url, content)
        return cache_name

    def entry(
        self, key, sha, *, rows=1, columns=3, size=100, recipe=RECIPE, adopted=None
    ):
        self.add(
            "manifest_entries", key, sha, "u", "r", rows, columns, size, recipe, adopted
        )

    def build(self, key, sha, *, size=100, listed=100, recipe=RECIPE):
        self.add("build_records", key, sha, None, "r", 41, 4, size, recipe, None)
        if listed is not None:
            self.add("build_files", f"data/{key}.parquet", listed)

    def published(self, key, column_names, *rows):
        for i, row in enumerate(rows):
            cells = list(zip(column_names, row, strict=True))
            self.add("published_rows", f"data/{key}.parquet", 200_000 * i, cells)

    def write(self, output_dir):
        """Append the rows added since the last call to the tables in ``output_dir``."""
        for name, rows in self.rows.items():
            new_rows, self._saved[name] = rows[self._saved[name] :], len(rows)
            random.Random(7).shuffle(new_rows)
            if new_rows or not self._writes:
                table_dir = Path(output_dir, f"{name}.parquet")
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    make_arrow_table(name, new_rows),
                    table_dir / f"part-{self._writes}.parquet",
                )
        self._writes += 1
        return str(output_dir)


def get_extension(url):
    _, dot, suffix = url.split("?")[0].split("/")[-1].rpartition(".")
    return dot + suffix if dot else ""
