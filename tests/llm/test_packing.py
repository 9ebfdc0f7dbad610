"""Round-trip tests for packing and unpacking lists."""

import numpy as np
import pyarrow as pa

from tallymill.llm.packing import pack_numbers, pack_words, unpack_numbers, unpack_words


def test_integers_use_minimum_byte_width():
    lists = [[0, 255], [], [256, 1, 0], [2**63 - 1, 7]]
    packed = [pack_numbers(np.array(x, np.int64), np.array([0, len(x)])) for x in lists]
    assert [len(array[0]["data"].as_py()) for array in packed] == [2, 0, 6, 16]
    numbers, offsets = unpack_numbers(pa.chunked_array(packed))
    assert (numbers.tolist(), offsets.tolist()) == (sum(lists, []), [0, 2, 2, 5, 7])


def test_floats_round_trip_without_precision_loss():
    packed = pack_numbers(np.array([0.0, -1 / 3, 1e-300]), np.array([0, 1, 3]))
    assert unpack_numbers(packed[1:], np.float64)[0].tolist() == [-1 / 3, 1e-300]


def test_word_round_trip_preserves_bytes_and_offsets():
    input_words = [b" ", b"\xff\x00", "é".encode()]
    words, offsets = unpack_words(
        pack_words(pa.array(input_words), np.array([0, 1, 3]))
    )
    assert (words.to_pylist(), offsets.tolist()) == (input_words, [0, 1, 3])
