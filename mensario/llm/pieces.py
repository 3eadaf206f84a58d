"""Encode and decode text with a unigram or BPE SentencePiece model.

Both operations are row-wise and deterministic, and need no shuffle. Segmentation uses the batched
Viterbi search in :mod:`mensario.llm.piece_lattice`, run once per distinct word.
"""

import re
import struct
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mensario.llm.piece_lattice import NO_PIECE, PieceLattice
from mensario.llm.texts import (
    unflatten_lists,
    to_code_points,
    split_at_offsets,
    flatten_lists,
    map_slices,
    sizes_to_offsets,
    to_utf8_bytes,
    whole_text,
)
from mensario.llm.words import (
    ENCODING_SLICE_BYTES,
    WordCache,
    read_vocabulary,
    broadcast_tokenizer,
)

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_BYTE = 6

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model: "PieceModel", *, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text produces no tokens.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text.
    It is false if normalization changes the text or the text contains the model's whitespace
    marker. Tie-breaking matches the ``sentencepiece`` library.
    """
    broadcast_model = broadcast_tokenizer(docs.sparkSession, model)

    def encode_pieces(texts):
        ids = broadcast_model.value.encode(texts)
        columns = {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        }
        if verify:
            columns["round_trip"] = pc.equal(broadcast_model.value.decode(ids), texts)
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    output_types = {"token_ids": "array<int>", "n_tokens": "long"}
    output_types |= {"round_trip": "boolean"} if verify else {}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encoded = map_slices(
        encode_pieces, schema, whole_text("text"), limit=ENCODING_SLICE_BYTES
    )
    return docs.withColumns({name: encoded[name] for name in output_types})


def decode_documents(encoded_docs: DataFrame, model: "PieceModel") -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null arrays are treated as empty, and control tokens produce no output. Null or out-of-range ids
    decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = col("token_ids").cast("array<long>")
    return encoded_docs.withColumn("text", map_slices(model.decode, "string", ids))


class PieceModel:
    """A tokenizer built from a SentencePiece model file.

    User-defined pieces in a BPE model, such as chat turn markers, are matched anywhere in the text
    (leftmost-longest) and never merged. Unigram models with user-defined pieces, and any model
    with ``UNUSED`` pieces, are rejected.
    """

    def __init__(self, model_proto: bytes, version: str = ""):
        model = _parse_protobuf_fields(model_proto)
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        entries = [
            _parse_piece(_parse_protobuf_fields(entry)) for entry in model[_PIECES]
        ]
        types = [piece_type for _, _, piece_type in entries]
        algorithm = _value(trainer, _MODEL_TYPE, _UNIGRAM)
        if (
            algorithm not in (_UNIGRAM, _BPE)
            or not {_UNKNOWN}
            <= set(types)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE}
            or (algorithm == _UNIGRAM and _USER_DEFINED in types)
            or _value(trainer, _SPACE_AS_SUFFIX, False)
            or not _value(normalizer, _ESCAPE_SPACES, True)
        ):
            raise ValueError("only plain unigram and BPE models are supported")

        self.version, self.size = version, len(entries)
        self._prefixed = _value(normalizer, _DUMMY_PREFIX, True)
        self._squeezed = _value(normalizer, _SQUEEZE_SPACES, True)
        self._rules = None
        if self._squeezed or _value(normalizer, _CHARACTER_MAP, b""):
            self._rules = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

        pieces, self._symbols, surfaces = {}, {}, [b""] * self.size
        self._byte_ids = np.full(256, NO_PIECE, np.int32) if _BYTE in types else None
        for piece_id, (piece, score, piece_type) in enumerate(entries):
            if piece_type == _NORMAL:
                pieces[piece], surfaces[piece_id] = (piece_id, score), piece.encode()
            elif piece_type == _USER_DEFINED:
                self._symbols[piece], surfaces[piece_id] = piece_id, piece.encode()
            elif piece_type == _BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.strip("<>").removeprefix("0x"))
                self._byte_ids[ord(surfaces[piece_id])] = piece_id
            elif piece_type == _UNKNOWN:
                surfaces[piece_id] = _value(trainer, _UNKNOWN_SURFACE, " ⁇ ".encode())
        # The second half of the lookup table decodes a text's first piece, with no leading space.
        unprefixed_surfaces = [
            (
                surface.removeprefix(b" ")
                if piece_type in (_NORMAL, _USER_DEFINED)
                else surface
            )
            for surface, piece_type in zip(surfaces, types)
        ]
        self._surfaces = pa.array(surfaces + unprefixed_surfaces, pa.large_binary())
        self._visible = np.array(types) != _CONTROL
        self._lattice = PieceLattice(
            pieces, types.index(_UNKNOWN), merges=algorithm == _BPE
        )
        self._cache = WordCache(_cuts([*pieces, *self._symbols]))

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
        return cls(*read_vocabulary(path, "piece_bpe_32k.model"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        encoded = self._cache.encode(self._normalized(texts), self._encode_words)
        return (
            self._with_unknowns_joined(encoded) if self._byte_ids is None else encoded
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids, offsets = flatten_lists(encoded)
        ids = flat_ids.fill_null(NO_PIECE).to_numpy()
        ids = np.where((ids < 0) | (ids >= self.size), self._lattice.unknown_id, ids)
        if self._prefixed or self._squeezed:
            visible_idx = np.append(np.flatnonzero(self._visible[ids]), len(ids))
            first_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
            ids[first_idx[first_idx < offsets[1:]]] += self.size
        data, piece_offsets = to_utf8_bytes(self._surfaces.take(ids))
        text_bytes = split_at_offsets(data, piece_offsets[offsets], pa.large_binary())
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in text_bytes.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
            )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._rules is not None:
            texts = pa.array(map(self._rules.normalize, texts.to_pylist()), pa.string())
        elif self._prefixed:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = to_code_points(words)
        piece_ids = self._segment(code_points, offsets)
        counts = (piece_ids != NO_PIECE).astype(np.int64)
        if self._byte_ids is None:
            return unflatten_lists(
                np.repeat(piece_ids, counts), sizes_to_offsets(counts)[offsets]
            )
        is_unk = piece_ids == self._lattice.unknown_id
        counts[is_unk] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unk], side="right"
        )
        unk_bytes = code_points[is_unk].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(piece_ids, counts)
        ids[ids == self._lattice.unknown_id] = self._byte_ids[
            np.frombuffer(unk_bytes, np.uint8)
        ]
        return unflatten_lists(ids, sizes_to_offsets(counts)[offsets])

    def _segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Match user-defined pieces and apply :meth:`PieceLattice.segment` between them."""
        matches = []
        if self._symbols:
            longest_first = sorted(self._symbols, key=len, reverse=True)
            find = re.compile("|".join(map(re.escape, longest_first))).finditer
            text = code_points.tobytes().decode("utf-32-le")
            matches = [
                match
                for span in pairwise(offsets.tolist())
                for match in find(text, *span)
            ]
        match_spans = np.array([match.span() for match in matches], np.int64)
        piece_ids = self._lattice.segment(
            code_points, np.sort(np.append(offsets, match_spans))
        )
        for match in matches:
            piece_ids[match.start() : match.end()] = NO_PIECE
            piece_ids[match.end() - 1] = self._symbols[match[0]]
        return piece_ids

    def _with_unknowns_joined(self, encoded: pa.Array) -> pa.ListArray:
        flat_ids, offsets = flatten_lists(encoded)
        is_unk = flat_ids.to_numpy() == self._lattice.unknown_id
        keep_mask = np.ones(len(flat_ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unk[1:] & is_unk[:-1])
        keep_mask[offsets] = True
        return unflatten_lists(
            flat_ids.filter(keep_mask[:-1]), sizes_to_offsets(keep_mask)[offsets]
        )


def _cuts(pieces) -> np.ndarray:
    """Return a mask of safe split points: byte pairs at a character boundary and in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
    can_split[data[:-1], data[1:]] = False
    return can_split


def _parse_piece(entry: dict[int, list]) -> tuple[str, float, int]:
    (score,) = struct.unpack("<f", _value(entry, _SCORE, bytes(4)))
    piece = _value(entry, _SPELLING, b"").decode().replace(_SPACE_MARK, " ")
    return piece, score, _value(entry, _KIND, _NORMAL)


def _value(fields: dict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
