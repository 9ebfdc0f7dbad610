"""Serialize lists of numbers or words into single binary values that are opaque to Spark."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    struct_array,
)

PACKED_NUMBERS_TYPE = "struct<width: long, data: binary>"

_MASKS = np.array([256**width - 1 for width in range(9)], np.uint64)
_WORD_SEPARATOR = b"\n"


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack 64-bit numbers into `PACKED_NUMBERS_TYPE` lists, dropping always-zero high bytes."""
    bits = np.ascontiguousarray(numbers).view("<u8")
    width = max((int(bits.max(initial=0)).bit_length() + 7) // 8, 1)
    data = np.ndarray(len(bits), f"V{width}", bits, strides=(8,)).copy().view(np.uint8)
    packed = binary_array(data, offsets * width).cast(pa.binary())
    return struct_array(width=np.full(len(packed), width), data=packed)


def _unpack_fixed_width(packed: pa.Array, width: int) -> np.ndarray:
    """Decode the numbers in packed lists that share the same byte width."""
    data, _ = flatten_bytes(packed)
    # Read eight bytes at each number's offset, then mask off all but the low `width` bytes.
    padded = np.append(data, np.zeros(8, np.uint8))
    return (
        np.ndarray(len(data) // width, "<u8", padded, strides=(width,)) & _MASKS[width]
    )


def unpack_numbers(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened numbers and their list offsets. Lists may differ in byte width."""
    packed = _combine_chunks(packed)
    data = packed.field("data")
    widths = packed.field("width").to_numpy()
    sizes = pc.binary_length(data).to_numpy() // widths
    unique_widths = np.unique(widths)
    if len(unique_widths) == 1:
        numbers = _unpack_fixed_width(data, unique_widths[0])
    else:
        numbers = np.empty(sizes.sum(), np.uint64)
        for width in unique_widths:
            mask = widths == width
            numbers[np.repeat(mask, sizes)] = _unpack_fixed_width(
                data.filter(mask), width
            )
    return numbers.view(dtype), sizes_to_offsets(sizes)


def pack_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Pack word lists into binary values. Lists must be non-empty and words free of newlines."""
    word_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words)
    return pc.binary_join(word_lists, _WORD_SEPARATOR)


def unpack_words(packed: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and their list offsets."""
    words = pc.split_pattern(_combine_chunks(packed), _WORD_SEPARATOR)
    return words.flatten(), sizes_to_offsets(words.value_lengths().to_numpy())
