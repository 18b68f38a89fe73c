"""Vectorised NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
# The payload header holds the entry count, or zero if the entries are uncompressed.
_HEADER_BYTES = 8
_MIN_COMPRESSION_SIZE = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, values)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    found = in_bounds[sorted_keys[positions[in_bounds]] == values[in_bounds]]
    return found, positions[found]


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list column without nulls to a matrix, padding shorter rows with zeros."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy().astype(dtype)
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset of a byte array as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column in which each row holds the bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_payloads(
    shuffle_keys: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Pack integer entries into one compressed payload (``parcel``) per shuffle key (``address``).

    Shuffling a payload costs a few bytes per entry, compared with tens for one row per entry. ``keys`` are
    delta-encoded, so they compress best in ascending order. Larger jobs have more shuffle keys and smaller payloads,
    so small payloads skip per-payload compression and are serialised together in one vectorised pass.
    """
    order = np.argsort(shuffle_keys, kind="stable")
    shuffle_keys = shuffle_keys[order].astype(np.int64)
    entries = np.stack(
        [column[order].astype(np.uint64) for column in (keys, *values)], axis=1
    )
    starts, lengths = find_runs(shuffle_keys)
    is_small = lengths < _MIN_COMPRESSION_SIZE

    def compress_large_payloads() -> Iterator[bytes]:
        for start, length in zip(
            starts[~is_small].tolist(), lengths[~is_small].tolist()
        ):
            payload_entries = entries[start : start + length]
            payload_entries[1:, 0] = np.diff(payload_entries[:, 0])
            byte_planes = payload_entries.view(np.uint8).T.tobytes()
            yield length.to_bytes(_HEADER_BYTES, "little") + pa.compress(
                byte_planes, "zstd", asbytes=True
            )

    sizes = lengths[is_small] * entries.shape[1]
    small_payloads = np.insert(
        entries[np.repeat(is_small, lengths)].ravel(), lengths_to_offsets(sizes)[:-1], 0
    )
    payloads = pa.concat_arrays(
        [
            to_binary_array(small_payloads, lengths_to_offsets(sizes + 1)),
            pa.array(compress_large_payloads(), pa.binary()),
        ]
    )
    indices = (
        np.where(is_small, np.cumsum(is_small), len(sizes) + np.cumsum(~is_small)) - 1
    )
    return pa.table({"address": shuffle_keys[starts], "parcel": payloads.take(indices)})


def unpack_payloads(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, ...]:
    """Decode a payload column. Return each entry's source row index, then the ``width`` entry columns as int64."""
    data, byte_offsets = to_bytes_and_offsets(column)
    words = sliding_uint64_windows(data)
    starts = byte_offsets[:-1] + _HEADER_BYTES
    header_counts = words[byte_offsets[:-1]].astype(np.int64)
    is_small = header_counts == 0
    lengths = np.where(
        is_small, (byte_offsets[1:] - starts) // (8 * width), header_counts
    )
    entries = np.empty((lengths.sum(), width), np.uint64)
    entry_offsets = lengths_to_offsets(lengths)
    sizes = lengths[is_small] * width
    positions = np.repeat(starts[is_small], sizes) + 8 * concat_ranges(0, sizes)
    entries[np.repeat(is_small, lengths)] = words[positions].reshape(-1, width)
    for row in np.flatnonzero(~is_small).tolist():
        payload_entries = entries[entry_offsets[row] : entry_offsets[row + 1]]
        byte_planes = pa.decompress(
            data[starts[row] : byte_offsets[row + 1]], payload_entries.nbytes, "zstd"
        )
        payload_entries.view(np.uint8)[:] = (
            np.frombuffer(byte_planes, np.uint8).reshape(-1, len(payload_entries)).T
        )
        payload_entries[:, 0] = np.cumsum(payload_entries[:, 0])
    return lengths_to_segment_ids(lengths), *entries.view(np.int64).T
