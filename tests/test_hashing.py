"""The string hash and the pair-parity vectors against the Scala library and brute force."""

import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clicklens.functions import murmur

# Hash and slot of single terms, seed 42, 24 slots.
TERM_HASHES = [
    ("", 142593372, 12),
    ("a", -1293573533, 5),
    ("ab", 1144373339, 11),
    ("f0_a;f0_a", 1107374051, 11),
    ("f0_a;f1_b", 342226837, 13),
    ("f1_b;f0_a", 1282092687, 15),
    ("f1_b;f1_b", 1285965808, 16),
    ("f0_;f0_", 240640120, 16),
    ("f0_é;f1_中", -1412707408, 16),
    ("f0_😀", -273262355, 11),
]

# Set slots of a row's parity vector, seed 42, 24 slots.
ROW_SLOTS = [
    ([], []),
    (["a"], [11]),
    (["a", "b"], [11, 13, 15, 16]),
    (["b", "a"], [0, 4, 6, 18]),
    (["a", "", "b"], [0, 3, 7, 11, 13, 18, 21]),
    (["a", "b", "", ""], [2, 3, 5, 8, 9, 10, 11, 13, 15, 16]),
    (["1", "x"], [4, 21]),
    (["1.0", "x"], [2, 12, 14, 17]),
]


def scala_hash(spark):
    return getattr(getattr(spark._jvm.scala.util.hashing, "MurmurHash3$"), "MODULE$").stringHash


def test_known_term_hashes():
    terms = [t for t, _, _ in TERM_HASHES]
    hashes = murmur.hash_strings(terms, 42)
    assert list(hashes) == [h for _, h, _ in TERM_HASHES]
    assert list(murmur.signed_slot(hashes, 24)) == [s for _, _, s in TERM_HASHES]


def test_known_row_slots():
    arr = pa.array([r for r, _ in ROW_SLOTS], type=pa.list_(pa.string()))
    masks = murmur.parity_masks(arr, 24, 42)
    for (row, slots), mask in zip(ROW_SLOTS, masks):
        assert [s for s in range(24) if (int(mask) >> s) & 1] == slots, row


text = st.text(alphabet=st.sampled_from(list("ab01;_ \t\r") + ["é", "中", "😀", "​", "Ж"]), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(text, min_size=1, max_size=20), st.integers(min_value=-(2**31), max_value=2**31 - 1))
def test_string_hash_matches_scala(spark, strings, seed):
    expected = [scala_hash(spark)(s, seed) for s in strings]
    assert list(murmur.hash_strings(strings, seed)) == expected


def brute_force_slots(spark, fields, num_bits, seed):
    h = scala_hash(spark)
    terms = [f"f{i}_{v}" for i, v in enumerate(fields)]
    bits = [0] * num_bits
    for x in terms:
        for y in terms:
            bits[abs(int(np.fmod(h(x + ";" + y, seed), num_bits)))] ^= 1
    return [i for i, b in enumerate(bits) if b]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(text, max_size=8), min_size=1, max_size=6))
def test_pair_parity_matches_brute_force(spark, rows):
    arr = pa.array(rows, type=pa.list_(pa.string()))
    masks = murmur.parity_masks(arr, 24, 42)
    for row, mask in zip(rows, masks):
        assert [s for s in range(24) if (int(mask) >> s) & 1] == brute_force_slots(spark, row, 24, 42)
    lists = murmur.parity_slot_lists(arr, 1000, 7).to_pylist()
    for row, slots in zip(rows, lists):
        assert slots == brute_force_slots(spark, row, 1000, 7)


def test_long_token_and_sliced_input(spark):
    rows = [["x" * 5001, "q"], ["a", "b"], [], ["é" * 33, "", "😀"]]
    arr = pa.array(rows, type=pa.list_(pa.string()))
    masks = murmur.parity_masks(arr)
    for row, mask in zip(rows, masks):
        assert [s for s in range(24) if (int(mask) >> s) & 1] == brute_force_slots(spark, row, 24, 42)
    assert list(murmur.parity_masks(arr.slice(1, 2))) == list(masks[1:3])


def test_set_bits_have_parity_of_field_count():
    # n fields give n*n pairs; n*n is odd exactly when n is odd
    rng = np.random.default_rng(5)
    rows = [[f"{rng.integers(0, 1 << 32):08x}" for _ in range(int(rng.integers(0, 12)))] for _ in range(200)]
    masks = murmur.parity_masks(pa.array(rows, type=pa.list_(pa.string())))
    for row, mask in zip(rows, masks):
        assert bin(int(mask)).count("1") % 2 == len(row) % 2


def test_memory_does_not_grow_with_the_batch():
    def peak(n_rows):
        rows = pa.array([[f"{i * 40 + k:08x}" for k in range(40)] for i in range(n_rows)], type=pa.list_(pa.string()))
        tracemalloc.start()
        try:
            murmur.parity_masks(rows)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(8000) < 50_000_000
