"""Reference reader that parses a whole source file in memory, character by character."""

import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from xml.etree import ElementTree

from tests.support.builders import digest


@dataclass
class Record:
    line_index: int
    text: str
    fields: list


@dataclass
class Source:
    content: bytes
    kind: str = "text"
    member_name: str | None = None
    refusal: str | None = None
    records: list = field(default_factory=list)

    @property
    def digest(self):
        return digest(self.content)

    @property
    def header(self):
        return self.records[0].fields

    @property
    def names(self):
        used_names = ["periodo_referencia"]
        for i, raw_name in enumerate(self.header):
            name, suffix = raw_name or f"Unnamed: {i}", 1
            if name in used_names:
                while f"{name}.{suffix}" in used_names + self.header:
                    suffix += 1
                name = f"{name}.{suffix}"
            used_names.append(name)
        return used_names[1:]

    @property
    def labels(self):
        return [
            f"Unnamed: {i}" if name is None else f"{name}.{suffix}" if suffix else name
            for i, name in enumerate(self.header)
            for suffix in [self.header[:i].count(name)]
        ]

    @property
    def rows(self):
        return [
            r.fields + [None] * (len(self.header) - len(r.fields))
            for r in self.records[1:]
        ]

    @property
    def counts(self):
        return len(self.records) - 1, len(self.header) + 1


def read_source(content):
    source, text = Source(content), content
    if content.startswith(b"PK\x03\x04"):
        try:
            text = _open_archive(source)
        except (
            zipfile.BadZipFile,
            OSError,
            zlib.error,
            LookupError,
            ElementTree.ParseError,
        ):
            source.refusal = "bad_archive"
            return source
    if text is not None:
        source.records = _split_records(
            text.decode(detect_encoding(text)), detect_separator(text)
        )
    if not source.records:
        source.refusal = "empty"
    elif text is not None and text.count(b'"') % 2:
        source.refusal = "open_quote"
    elif any(len(record.fields) > len(source.header) for record in source.records):
        source.refusal = "lost_columns"
    return source


def can_decode(content, encoding):
    try:
        content.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def detect_encoding(content):
    return next(
        name for name in ("utf-8-sig", "cp1252", "latin-1") if can_decode(content, name)
    )


def detect_separator(content):
    return max(";,\t|", key=lambda separator: content.count(separator.encode()))


def _split_outside_quotes(text, separator):
    parts, start, in_quotes = [], 0, False
    for i, character in enumerate(text):
        if character == '"':
            in_quotes = not in_quotes
        elif character == separator and not in_quotes:
            parts.append(text[start:i])
            start = i + 1
    return [*parts, text[start:]]


def _split_records(text, separator):
    *terminated_lines, last_line = _split_outside_quotes(text, "\n")
    records, line_index = [], 0
    for record in [*(line.removesuffix("\r") for line in terminated_lines), last_line]:
        if record:
            fields = [
                _unquote(value) or None
                for value in _split_outside_quotes(record, separator)
            ]
            records.append(Record(line_index, record, fields))
        line_index += record.count("\n") + 1
    return records


def _unquote(value):
    is_quoted = len(value) > 1 and value[0] == value[-1] == '"'
    return value[1:-1].replace('""', '"') if is_quoted else value


def _open_archive(source):
    source.kind = "zip"
    archive = zipfile.ZipFile(io.BytesIO(source.content))
    if "xl/workbook.xml" not in archive.namelist():
        source.member_name = [
            n for n in archive.namelist() if n.lower().endswith(".csv")
        ][0]
        return archive.read(source.member_name)
    source.kind, shared_strings = "xlsx", []
    if "xl/sharedStrings.xml" in archive.namelist():
        items = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        shared_strings = ["".join(item.itertext()) for item in items]
    sheet = ElementTree.fromstring(archive.read("xl/worksheets/sheet1.xml"))
    for row in sheet.iterfind("*/{*}row"):
        values = []
        for cell in row:
            value = "".join(cell.itertext())
            if value := shared_strings[int(value)] if cell.get("t") == "s" else value:
                letters = reversed(re.match("[A-Z]+", cell.get("r"))[0])
                column_no = sum(
                    (ord(letter) - 64) * 26**i for i, letter in enumerate(letters)
                )
                values += [None] * (column_no - 1 - len(values)) + [value]
        if len(values) - values.count(None) >= (1 if source.records else 2):
            source.records.append(Record(0, "", values))
    return None
