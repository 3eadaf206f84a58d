"""Vectorized field splitting for Arrow batches of delimited records."""

import numpy as np
import pyarrow as pa


def split_records(records: pa.Array) -> pa.ListArray:
    """Split decoded records into fields. Each record must be prefixed with its separator.

    Follows the rules of ``split_fields``. Empty fields become null, and a null record yields a
    single null field.
    """
    records = records.cast(pa.binary()).fill_null(b",")
    _, offsets_buffer, data_buffer = records.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(records) + 1, 4 * records.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_separator = data == np.repeat(data[offsets[:-1]], np.diff(offsets))
    is_quote = data == ord('"')
    token_positions = np.flatnonzero(is_separator | is_quote)
    sep_ranks = np.flatnonzero(is_separator[token_positions])
    sep_positions = token_positions[sep_ranks]
    quotes_before = sep_ranks - np.arange(len(sep_ranks))
    first_seps = np.searchsorted(sep_positions, offsets)
    is_unquoted = (
        quotes_before - np.repeat(quotes_before[first_seps[:-1]], np.diff(first_seps))
    ) & 1 == 0
    field_bounds = np.append(sep_positions[is_unquoted], len(data))

    quote_counts = np.diff(
        quotes_before[is_unquoted], append=len(token_positions) - len(sep_ranks)
    )
    candidates = np.flatnonzero(quote_counts >= 2)
    quoted_fields = candidates[
        is_quote[field_bounds[candidates] + 1]
        & is_quote[field_bounds[candidates + 1] - 1]
    ]
    keep_mask = np.ones(len(data), bool)
    field_sizes = np.diff(field_bounds) - 1
    keep_mask[field_bounds[:-1]] = keep_mask[field_bounds[quoted_fields] + 1] = (
        keep_mask[field_bounds[quoted_fields + 1] - 1]
    ) = False
    field_sizes[quoted_fields] -= 2

    # Unescape doubled quotes inside quoted fields by dropping every second consecutive quote.
    inner_quotes = np.flatnonzero(is_quote & keep_mask)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(inner_quotes, prepend=-1) > 1, inner_quotes, 0)
    )
    doubled_quotes = inner_quotes[(inner_quotes - run_starts) & 1 == 1]
    field_indices = np.searchsorted(field_bounds, doubled_quotes) - 1
    is_escaped = np.isin(field_indices, quoted_fields)
    keep_mask[doubled_quotes[is_escaped]] = False
    np.subtract.at(field_sizes, field_indices[is_escaped], 1)

    list_offsets = np.searchsorted(field_bounds, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, _build_string_array(data[keep_mask], field_sizes)
    )


def _build_string_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    validity_bitmap = np.packbits(sizes > 0, bitorder="little")
    offsets = np.zeros(len(sizes) + 1, np.int32)
    offsets[1:] = np.cumsum(sizes)
    buffers = [pa.py_buffer(array) for array in (validity_bitmap, offsets, data)]
    return pa.Array.from_buffers(pa.string(), len(sizes), buffers)
