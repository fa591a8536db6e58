"""Varint encoding of non-negative integers (seven bits per byte), used to serialise word ids for shuffles."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import lengths_to_offsets, get_bytes_and_offsets

# Small enough for the working arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into runs of the given ``lengths`` and encode each run as one binary value."""
    chunks = [
        _pack(values[start : start + _CHUNK_SIZE])
        for start in range(0, len(values), _CHUNK_SIZE)
    ]
    data = np.concatenate([np.zeros(0, np.uint8), *(packed for packed, _ in chunks)])
    sizes = np.concatenate([*(sizes for _, sizes in chunks), np.zeros(1, np.uint8)])
    run_bytes = np.add.reduceat(
        sizes, lengths_to_offsets(lengths)[:-1], dtype=np.int32
    ) * (lengths > 0)
    offsets = lengths_to_offsets(run_bytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``runs`` into a flat array of integers and the length of each run."""
    data, offsets = get_bytes_and_offsets(runs)
    values = np.flatnonzero(data < 128)
    lengths = np.diff(np.searchsorted(values, offsets))
    prev_end = -1
    # Decode in place: each entry holds the offset of its varint's last byte until it is overwritten.
    for start in range(0, len(values), _CHUNK_SIZE):
        ends = values[start : start + _CHUNK_SIZE]
        sizes = np.diff(ends, prepend=prev_end)
        prev_end = ends[-1]
        ends[:] = _unpack(data, ends, sizes)
    return values, lengths


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    offsets = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[offsets] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending_indices = np.flatnonzero(has_more)
        values = values[pending_indices] >> 7
        offsets = offsets[pending_indices] + 1
    return data, sizes


def _unpack(data: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, sizes.max()):
        pending_indices = np.flatnonzero(sizes > offset_from_end)
        values[pending_indices] = (
            values[pending_indices] << 7
            | data[ends[pending_indices] - offset_from_end] & 127
        )
    return values
