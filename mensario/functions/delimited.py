"""Column expressions over the raw bytes of delimited text.

Separators, quotes and line endings use the same single bytes in every supported encoding, so lines
are counted and split as bytes and decoded only once, when their values are needed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import contains, expr, lit, translate, when

from mensario.conventions import PERIOD_COLUMN

# Candidates in order of preference. Detection picks the first encoding that decodes every byte and
# the most frequent separator, breaking ties by this order.
UTF8 = "utf-8-sig"
CP1252 = "cp1252"
LATIN1 = "latin-1"
SEPARATORS = {"semicolons": ";", "commas": ",", "tabs": "\t", "bars": "|"}

# Byte sequences, as SQL literals.
ZIP_SIGNATURE = "X'504B0304'"
BYTE_ORDER_MARK = "X'EFBBBF'"
LF, CRLF = "X'0A'", "X'0D0A'"

# cp1252 differs from latin-1 only in 80..9F, and leaves five of those bytes undefined.
_CP1252_UNDEFINED = bytes([0x81, 0x8D, 0x8F, 0x90, 0x9D])
_CP1252_SPECIFIC = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in _CP1252_UNDEFINED
)


def occurrences(raw: str, character: str) -> Column:
    """Count occurrences of the single-byte ``character`` in ``raw``; both are SQL expressions."""
    contains_sql = f"contains(binary({raw}), binary({character}))"
    return expr(f"if({contains_sql}, {_count_occurrences(raw, character)}, 0)")


def is_invalid_utf8(raw: str) -> Column:
    return expr(f"NOT is_valid_utf8(string({raw}))")


def is_invalid_cp1252(raw: str) -> Column:
    return expr(
        " OR ".join(f"contains({raw}, X'{byte:X}')" for byte in _CP1252_UNDEFINED)
    )


def choose_encoding(has_invalid_utf8: Column, has_invalid_cp1252: Column) -> Column:
    """Choose the first encoding that is valid for every line of the file."""
    return (
        when(~has_invalid_utf8, UTF8)
        .when(~has_invalid_cp1252, CP1252)
        .otherwise(LATIN1)
    )


def is_empty_line(raw: str) -> Column:
    return expr(f"length({raw}) <= 2 AND {raw} IN (X'', {LF}, {CRLF})")


def strip_line_ending(raw: str) -> Column:
    """Strip one trailing LF or CRLF; a lone CR is treated as data."""
    return expr(
        f"""CASE WHEN endswith({raw}, {CRLF}) THEN substring({raw}, 1, length({raw}) - 2)
                 WHEN endswith({raw}, {LF}) THEN substring({raw}, 1, length({raw}) - 1)
                 ELSE {raw} END"""
    )


def decode(raw: str, encoding: str = "encoding") -> Column:
    """Decode bytes using the encoding named in the ``encoding`` column.

    Spark supports cp1252 only behind a session-wide legacy flag, so it is decoded as latin-1 and
    the few lines that contain cp1252-specific characters are translated.
    """
    latin1 = expr(f"decode({raw}, 'ISO-8859-1')")
    cp1252 = translate(
        latin1, _CP1252_SPECIFIC.decode("latin-1"), _CP1252_SPECIFIC.decode("cp1252")
    )
    # U+0080..U+00BF are the only characters whose UTF-8 encoding contains the byte C2.
    may_need_translation = contains(latin1.cast("binary"), lit(b"\xc2"))
    return (
        when(expr(f"{encoding} = '{UTF8}'"), expr(f"string({raw})"))
        .when(expr(f"{encoding} = '{CP1252}'") & may_need_translation, cp1252)
        .otherwise(latin1)
    )


def strip_quoted_sections(raw: str) -> str:
    """Return SQL that casts ``raw`` to a string and removes its quoted sections."""
    return f"""regexp_replace(string({raw}), '"[^"]*+"', '')"""


def count_fields(raw: str, separator: str = "separator") -> Column:
    """Count the fields in a record, ignoring separators inside quotes."""
    return expr(f"""if(contains({raw}, X'22'),
               size(split({strip_quoted_sections(raw)}, concat(r'\\', {separator}))),
               {_count_occurrences(raw, separator)} + 1)""")


def split_fields(text: str, separator: str = "separator") -> Column:
    """Split a decoded record into fields, unquoting them but leaving them otherwise unchanged.

    Possessive quantifiers keep matching linear and avoid stack overflows for fields of
    any length.
    """
    field_pattern = (
        rf"""concat(r'((?:[^"\', {separator}, r']++|"[^"]*+")*+)\', {separator})"""
    )
    return expr(rf"""if(contains({text}, '"'),
                transform(regexp_extract_all(concat({text}, {separator}), {field_pattern}, 1),
                          f -> if(startswith(f, '"') AND endswith(f, '"'),
                                  replace(substring(f, 2, length(f) - 2), '""', '"'), f)),
                split({text}, concat(r'\', {separator})))""")


def column_names(header: str) -> Column:
    """Convert header fields into unique output column names.

    An empty field becomes ``Unnamed: i``. A name that collides with the period column or an earlier
    column gets the smallest ``.k`` suffix that yields a name not yet used and not in the header.
    """
    base_names = (
        f"transform({header}, (name, i) -> if(name = '', concat('Unnamed: ', i), name))"
    )
    suffixed_names = (
        f"transform(sequence(1, 2 * size({header})), k -> concat(name, '.', k))"
    )
    first_available = f"get(array_except({suffixed_names}, concat(taken, {header})), 0)"
    unique_name = f"if(array_contains(taken, name), {first_available}, name)"
    return expr(
        f"""if(size(array_union({header}, array('', '{PERIOD_COLUMN}'))) = size({header}) + 2,
               {header},
               aggregate({base_names}, array('{PERIOD_COLUMN}'),
                         (taken, name) -> array_append(taken, {unique_name}),
                         taken -> slice(taken, 2, size(taken))))"""
    )


def normalize_header_names(header: str) -> Column:
    """Normalize header fields for reports: ``Unnamed: i`` if empty, ``.k`` on the k-th repeat."""
    return expr(
        f"""transform({header}, (name, i) -> CASE
                WHEN name = '' THEN concat('Unnamed: ', i)
                WHEN array_position({header}, name) = i + 1 THEN name
                ELSE concat(name, '.', i - size(array_remove(slice({header}, 1, i), name))) END)"""
    )


def _count_occurrences(raw: str, character: str) -> str:
    return (
        f"octet_length({raw}) - octet_length(replace(string({raw}), {character}, ''))"
    )
