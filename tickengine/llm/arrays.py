"""NumPy helpers for ragged arrays, stored as a flat array plus segment offsets (``bounds``)."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and the odd number nearest to 2**64 / golden ratio.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive elements with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open ranges. Adjacent ranges are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's zero-based dictionary code and the first index of each code."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``, reading it in eight-byte blocks."""
    block_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix(block_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    multiblock_ids = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[multiblock_ids] - 1) // 8
    slice_ids = np.repeat(multiblock_ids, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    block_sizes = np.minimum(sizes[slice_ids] - offsets, 8)
    block_hashes = mix(
        block_view[starts[slice_ids] + offsets] & _LOW_BYTE_MASKS[block_sizes]
    )
    positional_hashes = mix(block_hashes + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[multiblock_ids] += np.add.reduceat(
        positional_hashes, sizes_to_bounds(tail_counts)[:-1]
    )
    return mix(hashes + sizes.astype(np.uint64) * GOLDEN_RATIO_64)


def list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_numbers(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack non-negative integers into one binary value per segment, in the smallest common dtype."""
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    buffers = (bounds * downcast.itemsize).astype(np.int32), downcast
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_numbers(packed: pa.BinaryArray, counts: np.ndarray) -> np.ndarray:
    """Decode binary values from one or more ``pack_numbers`` calls. Each must be non-empty."""
    _, offsets, data_buffer = packed.cast(pa.binary()).buffers()
    bounds = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
    data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
    sizes = np.diff(bounds)
    values = np.empty(counts.sum(), np.uint64)
    widths = sizes // counts
    for width in np.unique(widths):
        has_width = widths == width
        values[has_width.repeat(counts)] = data[has_width.repeat(sizes)].view(
            f"<u{width}"
        )
    return values
