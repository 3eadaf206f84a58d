"""Stream the first sheet of a workbook as quoted, semicolon-separated UTF-8 text."""

import itertools
import re
import string
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import Element, iterparse

# Members read from the XLSX archive.
WORKBOOK = "xl/workbook.xml"
SHEET = "xl/worksheets/sheet1.xml"
SHARED_STRINGS = "xl/sharedStrings.xml"

SHEET_SEPARATOR = ";"

_column_numbers = {"": 0}


def sheet_as_text(workbook: zipfile.ZipFile) -> Iterator[bytes]:
    """Yield the first sheet as CSV chunks, with one line of raw values per non-empty row.

    Leading rows with fewer than two non-empty cells are treated as title rows and skipped.
    """
    shared_strings = []
    if SHARED_STRINGS in workbook.namelist():
        shared_strings = [
            _extract_rich_text(item, ns)
            for item, ns in _iter_elements(workbook, SHARED_STRINGS, "si")
        ]
    rows = (
        _read_nonempty_cells(row, ns, shared_strings)
        for row, ns in _iter_elements(workbook, SHEET, "row")
    )
    records = filter(None, itertools.dropwhile(lambda cells: len(cells) < 2, rows))
    for batch in itertools.batched(records, 4096):
        yield "".join(map(_format_csv_line, batch)).encode()


def _format_csv_line(cells: dict[int, str]) -> str:
    values = (
        cells.get(column, "").replace('"', '""') for column in range(1, max(cells) + 1)
    )
    return '"' + f'"{SHEET_SEPARATOR}"'.join(values) + '"\n'


def _iter_elements(
    workbook: zipfile.ZipFile, member: str, local_name: str
) -> Iterator[tuple[Element, str]]:
    """Yield ``(element, namespace prefix)`` for each XML element matching ``local_name``."""
    tag_suffix = "}" + local_name
    with workbook.open(member) as stream:
        for _, element in iterparse(stream):
            if element.tag == local_name or element.tag.endswith(tag_suffix):
                yield element, element.tag.removesuffix(local_name)
                element.clear()


def _read_nonempty_cells(
    row: Element, ns: str, shared_strings: list[str]
) -> dict[int, str]:
    cells, column = {}, 0
    for cell in row.iter(ns + "c"):
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            value = "".join(
                _extract_rich_text(item, ns) for item in cell.iter(ns + "is")
            )
        else:
            value = cell.findtext(ns + "v")
            if value and cell_type == "s":
                value = shared_strings[int(value)]
        if value:
            cells[column] = value
    return cells


def _extract_rich_text(item: Element, ns: str) -> str:
    """Concatenate the text of a string item and its formatted runs, ignoring phonetic hints."""
    return "".join(part.findtext(ns + "t", "") for part in (item, *item.iter(ns + "r")))


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column index of a cell reference such as ``AB12``, or 0 if it is empty."""
    letters = cell_ref.rstrip(string.digits)
    if letters not in _column_numbers:
        if not re.fullmatch("[A-Z]{1,3}", letters):
            raise ValueError(f"no sheet has a cell {cell_ref}")
        _column_numbers[letters] = (
            26 * _column_number(letters[:-1]) + ord(letters[-1]) - ord("@")
        )
    return _column_numbers[letters]
