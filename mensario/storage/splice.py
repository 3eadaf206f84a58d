"""Concatenate Parquet files with the same schema without decoding them.

Row groups are self-contained, so their bytes are copied verbatim. Only the footer, which stores
their offsets, has to be rewritten, and Arrow has no API for changing those offsets.
"""

import io
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

from mensario.storage.files import BLOCK_BYTES, atomic_output, open_file

_MAGIC = b"PAR1"
# The footer is a Thrift struct in the compact protocol. These are its type codes, and the field ID
# paths to the offsets of a row group, a column chunk, and its data and dictionary pages.
_FIXED_BYTES = {1: 0, 2: 0, 3: 1, 7: 8}
_INTEGERS = (4, 5, 6)
_BINARY = 8
_LIST = 9
_STRUCT = 12
_OFFSET_FIELD_PATHS = {(4, 5), (4, 1, 2), (4, 1, 3, 9), (4, 1, 3, 11)}


def concat_parquet_files(part_paths: Iterable[str], target_path: str) -> int:
    """Concatenate Parquet files that have no page indexes and return the output size in bytes."""
    merged_metadata = None
    with atomic_output(target_path) as output:
        output.write(_MAGIC)
        for part_path in part_paths:
            shift = output.tell() - len(_MAGIC)
            with open_file(part_path) as part:
                footer_size = int.from_bytes(part.read_at(4, part.size() - 8), "little")
                footer_start = part.size() - 8 - footer_size
                for offset in range(len(_MAGIC), footer_start, BLOCK_BYTES):
                    output.write(
                        part.read_at(min(BLOCK_BYTES, footer_start - offset), offset)
                    )
                footer = _shift_footer_offsets(
                    part.read_at(footer_size, footer_start), shift
                )
            framed_footer = _MAGIC + footer + len(footer).to_bytes(4, "little") + _MAGIC
            metadata = pq.read_metadata(pa.BufferReader(framed_footer))
            if merged_metadata is None:
                merged_metadata = metadata
            else:
                merged_metadata.append_row_groups(metadata)
        footer_buffer = pa.BufferOutputStream()
        merged_metadata.write_metadata_file(footer_buffer)
        output.write(footer_buffer.getvalue()[len(_MAGIC) :])
        return output.tell()


def _shift_footer_offsets(footer: bytes, shift: int) -> bytes:
    source, output = io.BytesIO(footer), bytearray()

    def copy_byte() -> int:
        output.extend(source.read(1))
        return output[-1]

    def copy_varint(increment: int = 0) -> int:
        value = bit_offset = 0
        while (byte := source.read(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << bit_offset
            bit_offset = bit_offset + 7
        value |= byte << bit_offset
        remaining = value and value + increment
        while remaining > 0x7F:
            output.append(remaining & 0x7F | 0x80)
            remaining >>= 7
        output.append(remaining)
        return value

    def copy_value(type_code: int, field_path: tuple[int, ...]) -> None:
        if type_code in _INTEGERS:
            # Zigzag encoding stores the sign in the lowest bit, so the shift is doubled.
            copy_varint(2 * shift if field_path in _OFFSET_FIELD_PATHS else 0)
        elif type_code == _LIST:
            count, element_type = divmod(copy_byte(), 16)
            for _ in range(count if count < 15 else copy_varint()):
                copy_value(element_type, field_path)
        elif type_code == _STRUCT:
            field_id = 0
            while field_header := copy_byte():
                id_delta, field_type = divmod(field_header, 16)
                field_id = field_id + id_delta if id_delta else copy_varint() // 2
                copy_value(field_type, (*field_path, field_id))
        else:
            output.extend(
                source.read(
                    copy_varint() if type_code == _BINARY else _FIXED_BYTES[type_code]
                )
            )

    copy_value(_STRUCT, ())
    return bytes(output)
