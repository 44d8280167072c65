"""SentencePiece encoding and decoding for BPE vocabularies.

Encoding starts from single characters. A priority queue holds every pair of adjacent symbols that forms a piece,
ordered by highest score and then leftmost position; the top pair is merged until the queue is empty. A merge cannot
span two bytes that are never adjacent in a piece, so texts are split there and each distinct chunk is encoded once.

All DataFrame operations are narrow transformations and require no shuffle.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from offerlens.llm.corpus import texts
from offerlens.llm.tasks import map_partitions, slice_batches

ID_TYPE = np.dtype("<i4")

_SPACE_MARK = "▁"
_DECODED = "doc_id long, n_tokens long, packed_ids binary, text string"
# Per-worker chunk cache limits (during a task and between tasks), and the estimated overhead per entry.
_CACHE_BYTES = 64 * 2**20
_IDLE_CACHE_BYTES = 24 * 2**20
_CACHE_ENTRY_BYTES = 120
_UNDECODABLE = re.compile("[\udc80-\udcff]")

# Constants from the model's protobuf schema: piece types, then field numbers of the model and its two specs.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_ID = 41
_END_ID = 42
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_MERGE_MODEL = 2


class LibraryMismatchError(RuntimeError):
    """Raised when a result differs from the sentencepiece library's output."""


def encode(
    docs_df: DataFrame, model_file: bytes, add_ends: bool = True, verify: bool = True
) -> DataFrame:
    """Encode each text and return ``doc_id, ids``, one row per input row.

    ``model_file`` is the content of a ``.model`` file. ``add_ends`` adds the BOS and EOS ids, in which case a
    null or empty text yields only those two. ``verify`` also encodes each batch with the sentencepiece library
    and fails the job on any mismatch, which roughly doubles the runtime.
    """
    return _map_with_model(
        texts(docs_df),
        model_file,
        partial(_encode_batches, add_ends, verify),
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, model_file: bytes, verify: bool = True) -> DataFrame:
    """Decode ``doc_id, ids`` into ``doc_id, n_tokens, packed_ids, text``, one row per input row.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, the format used by training shards. Null arrays
    are treated as empty, null ids are dropped, invalid UTF-8 bytes become U+FFFD, and an out-of-vocabulary id
    raises an error. ``verify`` checks each batch against the sentencepiece library.
    """

    def decode_partition(
        model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        for batch in batches:
            rows = [ids.values.drop_null().to_numpy() for ids in batch["ids"]]
            yield _decode_rows(verify, model, batch["doc_id"], rows)

    ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS long) AS doc_id",
        "coalesce(CAST(ids AS array<int>), array()) AS ids",
    )
    return _map_with_model(ids_df, model_file, decode_partition, _DECODED)


def round_trip(
    docs_df: DataFrame, model_file: bytes, add_ends: bool = True, verify: bool = True
) -> DataFrame:
    """Encode and then decode in one Python worker per task; chaining :func:`encode` and :func:`decode` needs two."""

    def round_trip_partition(
        model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        return (
            _decode_rows(verify, model, *columns)
            for columns in _encode_batches(add_ends, verify, model, batches)
        )

    return _map_with_model(texts(docs_df), model_file, round_trip_partition, _DECODED)


@lru_cache(maxsize=1)
def load_model(model_file: bytes) -> SentencePieceModel:
    """Load a serialized model. The most recent model and its chunk cache are reused within the process."""
    return SentencePieceModel(model_file)


class SentencePieceModel:
    """A BPE model with byte fallback and no normalization other than space handling."""

    def __init__(self, model_file: bytes) -> None:
        fields = list(_iter_protobuf_fields(model_file))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        piece_types = np.array(
            [piece.get(_PIECE_KIND, _NORMAL) for piece in pieces], np.uint8
        )
        _check_supported(trainer_spec, normalizer_spec, piece_types)

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self._ends = [
            struct.pack("<I", piece_id)
            for piece_id in (
                trainer_spec.get(_BEGIN_ID, 1),
                trainer_spec.get(_END_ID, 2),
            )
        ]
        self._prefix = _SPACE_MARK if normalizer_spec.get(_DUMMY_PREFIX, True) else ""
        self._kinds = piece_types
        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        surfaces = np.full(len(pieces), b"", object)
        surfaces[piece_types == _UNKNOWN] = trainer_spec.get(
            _UNKNOWN_SURFACE, " ⁇ ".encode()
        )
        for piece_id, piece in enumerate(pieces):
            piece_text = piece[_PIECE_TEXT].decode()
            packed_id = struct.pack("<I", piece_id)
            if piece_types[piece_id] == _NORMAL:
                self._ids[piece_text] = packed_id
                self._costs[piece_text] = -struct.unpack(
                    "<f", piece.get(_PIECE_SCORE, bytes(4))
                )[0]
                surfaces[piece_id] = piece_text.replace(_SPACE_MARK, " ").encode()
            elif piece_types[piece_id] == _BYTE:
                self._byte_ids[int(piece_text[1:-1], 16)] = packed_id
                surfaces[piece_id] = bytes([int(piece_text[1:-1], 16)])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._may_cut = _build_split_table(self._ids)
        self._cache, self._cached_bytes = {}, 0

    def encode(self, strings: Sequence[str], add_ends: bool = True) -> list[np.ndarray]:
        """Return the token ids for each text."""
        normalized = [
            (self._prefix + text.replace(" ", _SPACE_MARK)).encode() if text else b""
            for text in strings
        ]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        content = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(content)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        get_cached = self._cache.get
        encoded_chunks = [
            get_cached(chunk) or self._learn(chunk)
            for chunk in chunks.dictionary.to_numpy(False)
        ]
        packed_rows = _join_parts(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices),
            np.searchsorted(chunk_offsets, text_offsets),
        )
        return [
            np.frombuffer(ids.join(self._ends) if add_ends else ids, ID_TYPE)
            for ids in packed_rows
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode one row of token ids. A multi-byte character cannot span a control id."""
        is_control = self._kinds.take(ids) == _CONTROL
        segments = _join_parts(
            self._surfaces.take(ids), [0, *np.flatnonzero(is_control), len(ids)]
        )
        text = "".join(map(_decode_utf8, segments))
        has_prefix = (
            self._prefix and text and self._kinds[ids[is_control.argmin()]] == _NORMAL
        )
        return text.removeprefix(" ") if has_prefix else text

    def shrink_cache(self) -> None:
        """Evict the newest chunks down to the idle cache limit; frequent chunks tend to be cached first."""
        while self._cached_bytes > _IDLE_CACHE_BYTES:
            self._cached_bytes -= (
                sum(map(len, self._cache.popitem())) + _CACHE_ENTRY_BYTES
            )

    def _learn(self, chunk: bytes) -> bytes:
        if self._cached_bytes > _CACHE_BYTES:
            self.shrink_cache()
        packed_ids = self._cache[chunk] = self._merge(chunk.decode())
        self._cached_bytes += len(chunk) + len(packed_ids) + _CACHE_ENTRY_BYTES
        return packed_ids

    def _merge(self, chunk: str) -> bytes:
        """Apply BPE merges to one chunk and return its packed ids.

        ``ends[i]`` is the end offset of the symbol starting at ``i``, and ``starts[j]`` is the inverse mapping.
        A heap entry is stale once either of its symbols has been consumed by another merge.
        """
        size, get_cost = len(chunk), self._costs.get
        starts = list(range(-1, size))
        ends = list(range(1, size + 1))
        heap = [
            (cost, i, i + 1, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(chunk[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, middle, right = heappop(heap)
            if ends[left] != middle or ends[middle] != right:
                continue
            ends[left], ends[middle], starts[right] = right, 0, left
            if left and (cost := get_cost(chunk[starts[left] : right])) is not None:
                heappush(heap, (cost, starts[left], left, right))
            if (
                right < size
                and (cost := get_cost(chunk[left : ends[right]])) is not None
            ):
                heappush(heap, (cost, left, right, ends[right]))

        packed_ids, left = [], 0
        while left < size:
            symbol = chunk[left : ends[left]]
            packed_ids.append(
                self._ids.get(symbol)
                or b"".join([self._byte_ids[byte] for byte in symbol.encode()])
            )
            left = ends[left]
        return b"".join(packed_ids)


def _map_with_model(
    df: DataFrame, model_file: bytes, work: Callable[..., Iterator[list]], schema: str
) -> DataFrame:
    """Run ``work`` on each partition with the broadcast model, validating it on the driver first to fail fast."""
    SentencePieceModel(model_file)
    model_broadcast = df.sparkSession.sparkContext.broadcast(model_file)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        model = load_model(model_broadcast.value)
        yield from work(model, batches)
        model.shrink_cache()

    return map_partitions(df, process_partition, schema)


def _encode_batches(
    add_ends: bool,
    verify: bool,
    model: SentencePieceModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for batch in slice_batches(batches):
        strings = batch["text"].to_pylist()
        encoded = model.encode(strings, add_ends)
        if verify:
            expected = model.library.encode_as_numpy(
                strings, add_bos=add_ends, add_eos=add_ends, num_threads=1
            )
            _check_library_match(
                batch["doc_id"], map(np.array_equal, encoded, expected)
            )
        yield [batch["doc_id"], encoded]


def _decode_rows(
    verify: bool,
    model: SentencePieceModel,
    doc_ids: pa.Array,
    rows: Sequence[np.ndarray],
) -> list:
    decoded = [model.decode(ids) for ids in rows]
    if verify:
        _check_library_match(doc_ids, map(eq, decoded, map(model.library.decode, rows)))
    return [
        doc_ids,
        list(map(len, rows)),
        [ids.astype(ID_TYPE, copy=False).tobytes() for ids in rows],
        decoded,
    ]


def _check_library_match(doc_ids: pa.Array, matches: Iterable[bool]) -> None:
    for doc_id, is_match in zip(doc_ids.to_pylist(), matches, strict=True):
        if not is_match:
            raise LibraryMismatchError(
                f"document {doc_id}: the sentencepiece library gives another result"
            )


def _join_parts(parts: pa.LargeBinaryArray, bounds: Sequence[int]) -> list[bytes]:
    """Concatenate the parts between each pair of consecutive bounds."""
    _, offsets, content = parts.buffers()
    byte_offsets = np.frombuffer(offsets, np.int64)[bounds].tolist()
    return [content[start:end].to_pybytes() for start, end in pairwise(byte_offsets)]


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE.sub("�", content.decode(errors="surrogateescape"))


def _build_split_table(pieces: Sequence[str]) -> np.ndarray:
    """Build a mask of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {
        pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
    }:
        can_split[pair] = False
    return can_split.ravel()


def _check_supported(
    trainer_spec: dict, normalizer_spec: dict, piece_types: np.ndarray
) -> None:
    requirements = {
        "merge-type pieces": trainer_spec.get(_MODEL_TYPE) == _MERGE_MODEL,
        "byte fallback": trainer_spec.get(_BYTE_FALLBACK),
        "begin and end ids": max(
            trainer_spec.get(_BEGIN_ID, 1), trainer_spec.get(_END_ID, 2)
        )
        < len(piece_types),
        "no user-defined or unused pieces": np.isin(
            piece_types, [_NORMAL, _UNKNOWN, _CONTROL, _BYTE]
        ).all(),
        "no character map": not normalizer_spec.get(_CHARACTER_MAP),
        "every space kept": not normalizer_spec.get(_SQUEEZE_SPACES, True),
        "spaces marked before words": normalizer_spec.get(_MARK_SPACES, True)
        and not trainer_spec.get(_SPACE_AS_SUFFIX),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"unsupported SentencePiece model; it must have {', '.join(missing)}"
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` from a protobuf message. Varints are decoded; other values are raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
