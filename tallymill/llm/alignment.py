"""Banded edit distance using the bit-vector algorithm of Myers (1999)."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_CELLS_AT_ONCE = 2**22
_FIRST_BAND = 256


def _match_masks(
    rows: np.ndarray, columns: np.ndarray, offset: int, width: int
) -> Iterator[int]:
    """Yield a bitmask per column, with a bit set for each row in its band whose symbol matches."""
    padded = np.pad(rows, (offset, width), constant_values=-1)
    bands = sliding_window_view(padded, width)
    batch_size = max(_CELLS_AT_ONCE // width, 1)
    for start in range(0, len(columns), batch_size):
        symbols = columns[start : start + batch_size, None]
        packed = np.packbits(
            bands[start : start + len(symbols)] == symbols, 1, "little"
        )
        data = packed.tobytes()
        bytes_per_mask = packed.shape[1]
        for pos in range(0, len(data), bytes_per_mask):
            yield int.from_bytes(data[pos : pos + bytes_per_mask], "little")


def _banded_distance(longer: np.ndarray, shorter: np.ndarray, max_distance: int) -> int:
    """Return the edit distance if it is at most `max_distance`, otherwise some larger value.

    `v_pos` and `v_neg` are bit vectors marking the band rows with a +1 or -1 vertical delta, and
    `h_pos` and `h_neg` are their horizontal counterparts. `top_distance` is the distance just above
    the band, which shifts down one row per column.
    """
    length_diff = len(longer) - len(shorter)
    offset = (max_distance - length_diff) // 2
    width = length_diff + 2 * offset + 1
    band_mask = (1 << width) - 1
    high_bit = 1 << (width - 1)
    top_distance = offset + 1
    v_neg = (1 << (offset + 1)) - 1
    v_pos = band_mask ^ v_neg
    for match_mask in _match_masks(longer, shorter, offset, width):
        top_distance += 1 + (v_pos & 1) - (v_neg & 1)
        v_pos, v_neg = v_pos >> 1 | high_bit, v_neg >> 1
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & band_mask
        v_neg = h_pos & diag_zero & band_mask
    row_mask = (1 << (length_diff + offset + 1)) - 1
    return (
        top_distance + (v_pos & row_mask).bit_count() - (v_neg & row_mask).bit_count()
    )


def _common_prefix_length(longer: np.ndarray, shorter: np.ndarray) -> int:
    return int(np.argmin(np.append(longer[: len(shorter)] == shorter, False)))


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_distance`.

    Symbols must be non-negative integers. Narrow bands are tried first, so similar sequences are
    cheap to compare.
    """
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(longer, shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    if len(longer) <= max_distance:
        return True
    if np.isin(longer, shorter, invert=True).sum() > max_distance:
        return False
    band_limit = min(length_diff + _FIRST_BAND, max_distance)
    while _banded_distance(longer, shorter, band_limit) > max_distance:
        if band_limit == max_distance:
            return False
        band_limit = min(band_limit * 8, max_distance)
    return True
