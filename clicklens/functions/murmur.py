"""Vectorised 32-bit string hashing for the feature-hashing trick.

The click model hashes every interaction term with the string variant of
MurmurHash3 that the Scala standard library exposes as
``scala.util.hashing.MurmurHash3.stringHash``.  It differs from the usual
byte-oriented MurmurHash3 x86-32:

* input is the string's UTF-16 code units, taken two at a time as
  ``(c0 << 16) + c1``;
* an odd last code unit is mixed into the state without the rotate/multiply
  step that full blocks get;
* the finaliser uses the length in code units.

Spark's own ``hash``/``xxhash64`` and ``HashingTF`` give different values, so
the arithmetic lives here, over NumPy ``uint32`` arrays, and runs inside Arrow
UDFs on the executors.  Everything works on *flat* unit arrays with offsets, so
a batch of strings is hashed with a handful of array operations per block
position rather than per string.

Interaction terms ``x;y`` are never materialised: the state after ``x;`` is
computed once per term and every pair continues from it with the per-term mixed
blocks of ``y``.  That cuts the work per pair to one state update per block of
``y`` plus the finaliser.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# MurmurHash3 x86-32 constants (block multipliers, state step, finaliser).
C1 = np.uint32(0xCC9E2D51)
C2 = np.uint32(0x1B873593)
STEP = np.uint32(0xE6546B64)
FMIX1 = np.uint32(0x85EBCA6B)
FMIX2 = np.uint32(0xC2B2AE35)
FIVE = np.uint32(5)

SEPARATOR = ord(";")  # joins the two terms of an interaction pair
MAGNITUDES = (1 << 31) + 1  # slot count at which a pair's slot is the magnitude of its hash
BLOCK_PAIRS = 1 << 16  # interaction pairs hashed at once, few enough to stay in the processor's cache


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def mix_block(k: np.ndarray) -> np.ndarray:
    """The per-block scramble: multiply, rotate 15, multiply."""
    k = k * C1
    k = _rotl(k, 15)
    return k * C2


def _absorb(h: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Fold a scrambled full block into the state."""
    h = h ^ k
    h = _rotl(h, 13)
    return h * FIVE + STEP


def _finalise(h: np.ndarray, n_units: np.ndarray) -> np.ndarray:
    h = h ^ n_units.astype(np.uint32)
    h = h ^ (h >> np.uint32(16))
    h = h * FMIX1
    h = h ^ (h >> np.uint32(13))
    h = h * FMIX2
    return h ^ (h >> np.uint32(16))


def segment_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flat indices ``starts[i] + 0 .. lengths[i]-1`` for every segment, concatenated."""
    lengths = np.asarray(lengths, dtype=np.int64)
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths)
    shift = np.repeat(np.asarray(starts, dtype=np.int64) - (ends - lengths), lengths)
    return shift + np.arange(total, dtype=np.int64)


# --------------------------------------------------------------------------
# Strings to UTF-16 code units
# --------------------------------------------------------------------------


def utf16_units(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-16 code units of every string of an Arrow string array.

    Returns ``(units, offsets)``: ``units`` is a flat ``uint32`` array and string
    ``i`` occupies ``units[offsets[i]:offsets[i+1]]``.  Nulls count as empty
    strings.  ASCII strings (nearly all of a click log) are copied straight from
    the UTF-8 buffer; only non-ASCII strings go through Python's UTF-16 encoder.
    """
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if pa.types.is_large_string(strings.type):
        strings = strings.cast(pa.string())
    n = len(strings)
    if n == 0:
        return np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
    bufs = strings.buffers()
    byte_off = np.frombuffer(bufs[1], dtype=np.int32, count=strings.offset + n + 1)[strings.offset:].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    byte_len = np.diff(byte_off)
    if strings.null_count:
        byte_len = np.where(strings.is_null().to_numpy(zero_copy_only=False), 0, byte_len)
    ascii_mask = pc.fill_null(pc.string_is_ascii(strings), True).to_numpy(zero_copy_only=False)
    if ascii_mask.all():
        offsets = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(byte_len, out=offsets[1:])
        units = data[segment_index(byte_off[:-1], byte_len)].astype(np.uint32)
        return units, offsets

    odd_idx = np.flatnonzero(~ascii_mask)
    encoded = [strings[int(i)].as_py().encode("utf-16-le") for i in odd_idx]
    unit_len = byte_len.copy()
    unit_len[odd_idx] = [len(e) // 2 for e in encoded]
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(unit_len, out=offsets[1:])
    units = np.empty(int(offsets[-1]), dtype=np.uint32)
    plain = np.flatnonzero(ascii_mask)
    dst = segment_index(offsets[plain], byte_len[plain])
    units[dst] = data[segment_index(byte_off[plain], byte_len[plain])]
    if encoded:
        wide = np.frombuffer(b"".join(encoded), dtype="<u2").astype(np.uint32)
        units[segment_index(offsets[odd_idx], unit_len[odd_idx])] = wide
    return units, offsets


# --------------------------------------------------------------------------
# Whole-string hashing
# --------------------------------------------------------------------------


def _run_blocks(h: np.ndarray, k_flat: np.ndarray, k_off: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Absorb ``n_blocks[i]`` scrambled blocks ``k_flat[k_off[i]:]`` into ``h[i]``.

    Lanes are ordered by block count so that the lanes still running at block
    ``b`` form a prefix; total work is the total number of blocks.
    """
    if len(h) == 0:
        return h
    order = np.argsort(-n_blocks.astype(np.int64), kind="stable")
    hs = h[order]
    offs = k_off[order]
    nb = n_blocks[order]
    max_nb = int(nb[0]) if len(nb) else 0
    if max_nb:
        # active[b] = number of lanes with more than b blocks
        counts = np.bincount(nb, minlength=max_nb + 1)
        active = len(nb) - np.cumsum(counts)[:max_nb]
        for b in range(max_nb):
            c = int(active[b])
            hs[:c] = _absorb(hs[:c], k_flat[offs[:c] + b])
    out = np.empty_like(h)
    out[order] = hs
    return out


def _scrambled_blocks(units: np.ndarray, offsets: np.ndarray, lead: int | None = None):
    """Scrambled full blocks and tail of each string, optionally after a leading unit.

    Returns ``(k_flat, k_off, n_blocks, tail_k)``; ``tail_k`` is 0 where the string
    has an even number of units (absorbing 0 is a no-op, like having no tail).
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1]
    if lead is not None:
        lengths_eff = lengths + 1
    else:
        lengths_eff = lengths
    n_blocks = lengths_eff // 2
    k_off = np.zeros(len(lengths), dtype=np.int64)
    if len(lengths):
        k_off[1:] = np.cumsum(n_blocks)[:-1]
    total = int(n_blocks.sum())
    # position of the first unit of block b of string i in the (virtual) string
    blk = segment_index(np.zeros(len(lengths), dtype=np.int64), n_blocks)  # b for each block
    owner = np.repeat(np.arange(len(lengths)), n_blocks)
    first = starts[owner] + 2 * blk
    if lead is not None:
        first = first - 1  # the virtual string is lead + string
        hi = np.where(blk == 0, np.uint32(lead), units[np.maximum(first, 0)] if total else np.zeros(0, np.uint32))
        lo = units[first + 1] if total else np.zeros(0, np.uint32)
    else:
        hi = units[first] if total else np.zeros(0, np.uint32)
        lo = units[first + 1] if total else np.zeros(0, np.uint32)
    k_flat = mix_block((hi.astype(np.uint32) << np.uint32(16)) + lo.astype(np.uint32))
    tail_k = np.zeros(len(lengths), dtype=np.uint32)
    has_tail = (lengths_eff % 2) == 1
    if has_tail.any():
        last = offsets[1:][has_tail] - 1
        tail_units = units[np.maximum(last, 0)].astype(np.uint32)
        if lead is not None:
            # a lead unit on an empty string is itself the tail
            tail_units = np.where(lengths[has_tail] == 0, np.uint32(lead), tail_units)
        tail_k[has_tail] = mix_block(tail_units)
    return k_flat, k_off, n_blocks, tail_k


def string_hash(units: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """Signed 32-bit hash of every string given as flat UTF-16 units with offsets."""
    k_flat, k_off, n_blocks, tail_k = _scrambled_blocks(units, offsets)
    h = np.full(len(n_blocks), np.uint32(seed & 0xFFFFFFFF), dtype=np.uint32)
    h = _run_blocks(h, k_flat, k_off, n_blocks)
    h = h ^ tail_k
    h = _finalise(h, np.diff(offsets))
    return h.view(np.int32)


def hash_strings(strings: list[str] | pa.Array, seed: int) -> np.ndarray:
    """Convenience: hash Python or Arrow strings."""
    arr = strings if isinstance(strings, (pa.Array, pa.ChunkedArray)) else pa.array(strings, type=pa.string())
    units, offsets = utf16_units(arr)
    return string_hash(units, offsets, seed)


def signed_slot(h: np.ndarray, num_bits: int) -> np.ndarray:
    """``|h rem num_bits|`` with the remainder taking the sign of ``h`` (equal to ``|h| mod num_bits``)."""
    hu = h.view(np.uint32)
    magnitude = np.where(hu >> np.uint32(31), ~hu + np.uint32(1), hu)  # |h| as unsigned, exact for -2**31
    return (magnitude % np.uint32(num_bits)).astype(np.int64)


# --------------------------------------------------------------------------
# Namespaced terms and their interaction pairs
# --------------------------------------------------------------------------


def _position_prefix_units(max_pos: int) -> tuple[np.ndarray, np.ndarray]:
    """Units of ``f<i>_`` for i in 0..max_pos-1, flat with offsets."""
    text = "".join(f"f{i}_" for i in range(max_pos))
    units = np.frombuffer(text.encode("ascii"), dtype=np.uint8).astype(np.uint32)
    lengths = np.array([len(f"f{i}_") for i in range(max_pos)], dtype=np.int64)
    offsets = np.zeros(max_pos + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return units, offsets


def namespaced_term_units(field_units, field_offsets, positions):
    """Units of ``f<pos>_<field>`` for every field, flat with offsets."""
    n = len(positions)
    max_pos = int(positions.max()) + 1 if n else 0
    p_units, p_off = _position_prefix_units(max_pos)
    p_len = np.diff(p_off)[positions] if n else np.zeros(0, np.int64)
    f_len = np.diff(field_offsets)
    t_len = p_len + f_len
    t_off = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(t_len, out=t_off[1:])
    units = np.empty(int(t_off[-1]), dtype=np.uint32)
    if n:
        units[segment_index(t_off[:-1], p_len)] = p_units[segment_index(p_off[positions], p_len)]
        units[segment_index(t_off[:-1] + p_len, f_len)] = field_units[segment_index(field_offsets[:-1], f_len)]
    return units, t_off


def pair_slots(term_units, term_offsets, row_starts, row_counts, num_bits, seed):
    """Slots of ``x + ";" + y`` for every ordered pair of terms within each row.

    Yields ``(rows, slots)`` blocks of at most ``BLOCK_PAIRS`` pairs or one ``y``: column ``j`` of ``slots`` has
    the pairs of one ``y`` with terms ``x`` of its row ``rows[j]``.  A block holds only rows with equally many ``x``,
    so it is a full matrix that stays in the processor's cache.
    """
    m = np.diff(term_offsets)  # term lengths in units
    seed_u = np.uint32(seed & 0xFFFFFFFF)
    counts = np.asarray(row_counts, dtype=np.int64)
    starts = np.asarray(row_starts, dtype=np.int64)
    row_of_term = np.repeat(np.arange(len(counts)), counts)

    # State after the full blocks of "x;" for every term x.  When x has odd
    # length the separator closes x's last block; otherwise it stays pending
    # and opens the first block of y.
    k0_flat, k0_off, nb0, tail0 = _scrambled_blocks(term_units, term_offsets)
    x_state = _run_blocks(np.full(len(m), seed_u, dtype=np.uint32), k0_flat, k0_off, nb0)
    odd = (m % 2) == 1
    if odd.any():
        last_unit = term_units[term_offsets[1:][odd] - 1].astype(np.uint32)
        x_state[odd] = _absorb(x_state[odd], mix_block((last_unit << np.uint32(16)) + np.uint32(SEPARATOR)))
    # Blocks of y after the pending separator (x of even length).
    k1_flat, k1_off, nb1, tail1 = _scrambled_blocks(term_units, term_offsets, lead=SEPARATOR)

    for x_is_odd, k_flat, k_off, nb, tail in ((True, k0_flat, k0_off, nb0, tail0), (False, k1_flat, k1_off, nb1, tail1)):
        members = np.flatnonzero(odd == x_is_odd)
        per_row = np.bincount(row_of_term[members], minlength=len(counts))
        first = np.cumsum(per_row) - per_row
        for width in np.unique(per_row[per_row > 0]):
            rows = np.flatnonzero(per_row == width)
            xs = members[first[rows][:, None] + np.arange(width)]
            states, lengths = x_state[xs], m[xs].astype(np.uint32) + np.uint32(1)
            ys = segment_index(starts[rows], counts[rows])
            own = np.repeat(np.arange(len(rows)), counts[rows])
            # terms with many blocks first, so those still running at a block are a prefix
            order = np.argsort(-nb[ys], kind="stable")
            step = max(1, BLOCK_PAIRS // int(width))
            for at in range(0, len(ys), step):
                y, row = ys[order[at:at + step]], own[order[at:at + step]]
                h = np.ascontiguousarray(states[row].T)
                _absorb_columns(h, k_flat, k_off[y], nb[y])
                h ^= tail[y]
                units = np.ascontiguousarray(lengths[row].T)
                units += m[y].astype(np.uint32)
                yield rows[row], _slots_in_place(h, units, num_bits)


def _absorb_columns(h: np.ndarray, k_flat: np.ndarray, k_off: np.ndarray, n_blocks: np.ndarray) -> None:
    """In place: absorb ``n_blocks[j]`` blocks from ``k_flat[k_off[j]:]`` into column ``j``; ``n_blocks`` descends."""
    running = len(n_blocks) - np.cumsum(np.bincount(n_blocks))[:-1]
    spare = np.empty_like(h)
    for b, c in enumerate(running):
        hv, tv = h[:, :c], spare[:, :c]
        hv ^= k_flat[k_off[:c] + b]
        np.right_shift(hv, np.uint32(19), out=tv)
        hv <<= np.uint32(13)
        hv |= tv
        hv *= FIVE
        hv += STEP


def _slots_in_place(h: np.ndarray, n_units: np.ndarray, num_bits: int) -> np.ndarray:
    """``signed_slot`` of the finalised states ``h``; both arrays are used up."""
    h ^= n_units
    spare = n_units
    for shift, factor in ((16, FMIX1), (13, FMIX2), (16, None)):
        np.right_shift(h, np.uint32(shift), out=spare)
        h ^= spare
        if factor is not None:
            h *= factor
    signed = h.view(np.int32)
    np.abs(signed, out=signed)  # -2**31 stays, and is its own magnitude as unsigned
    np.floor_divide(h, np.uint32(num_bits), out=spare)
    spare *= np.uint32(num_bits)
    h -= spare
    return h


def list_field_units(fields: pa.Array):
    """Flatten an Arrow ``list<string>`` array into units, per-field positions and row slices."""
    if isinstance(fields, pa.ChunkedArray):
        fields = fields.combine_chunks()
    n_rows = len(fields)
    offs = fields.offsets.to_numpy().astype(np.int64)
    if fields.null_count:
        valid = fields.is_valid().to_numpy(zero_copy_only=False)
        counts = np.where(valid, np.diff(offs), 0)
    else:
        counts = np.diff(offs)
    values = fields.values
    starts_in_values = offs[:-1]
    # gather exactly the used values, row by row
    idx = segment_index(starts_in_values, counts)
    flat = values.take(pa.array(idx, type=pa.int64())) if len(idx) != len(values) or fields.null_count else values
    units, u_off = utf16_units(flat)
    row_starts = np.zeros(n_rows, dtype=np.int64)
    if n_rows:
        row_starts[1:] = np.cumsum(counts)[:-1]
    positions = np.arange(int(counts.sum()), dtype=np.int64) - np.repeat(row_starts, counts)
    return units, u_off, positions, row_starts, counts


def row_chunks(fields: pa.Array, num_bits: int, seed: int, max_terms: int = 50_000, max_slots: int = 4_000_000, held: int | None = None):
    """The pair slots of ``fields``, a limited number of rows at a time: ``(first row, number of rows, pair_slots)``.

    A chunk has at most ``max_terms`` terms and ``max_slots`` slots, or one row, so memory does not grow with the batch.
    The caller holds ``held`` slots of a row, by default ``num_bits``.
    """
    counts = pc.fill_null(pc.list_value_length(fields), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(counts)
    start = 0
    while start < len(counts):
        within = int(np.searchsorted(ends, ends[start] - counts[start] + max_terms, side="right"))
        stop = max(start + 1, min(within, start + max_slots // (held or num_bits)))
        units, offsets, positions, row_starts, row_counts = list_field_units(fields.slice(start, stop - start))
        t_units, t_off = namespaced_term_units(units, offsets, positions)
        yield start, stop - start, pair_slots(t_units, t_off, row_starts, row_counts, num_bits, seed)
        start = stop


def parity_masks(fields: pa.Array, num_bits: int = 24, seed: int = 42) -> np.ndarray:
    """Parity bit vector of every row packed into an int64 (slot s is bit s); num_bits <= 62."""
    if num_bits > 62:
        raise ValueError("bit masks hold at most 62 slots; use parity_slot_lists for wider spaces")
    word = np.uint32 if num_bits <= 32 else np.uint64
    out = np.zeros(len(fields), dtype=np.int64)
    for row0, _, blocks in row_chunks(fields, num_bits, seed):
        for rows, slots in blocks:
            bits = np.left_shift(word(1), slots, dtype=word)
            np.bitwise_xor.at(out, row0 + rows, np.bitwise_xor.reduce(bits, axis=0).astype(np.int64))
    return out


def parity_slot_lists(fields: pa.Array, num_bits: int, seed: int) -> pa.Array:
    """Ascending list of odd-parity slots of every row, as an Arrow ``list<int32>``."""
    per_row = np.zeros(len(fields), dtype=np.int64)
    values = []
    for row0, n, blocks in row_chunks(fields, num_bits, seed):
        hits = np.zeros(n * num_bits, dtype=np.uint8)  # counts wrap around at 256, which keeps their parity
        for rows, slots in blocks:
            np.add.at(hits, (slots + rows * num_bits).ravel(), np.uint8(1))
        odd = np.flatnonzero(hits & 1)
        per_row[row0:row0 + n] = np.bincount(odd // num_bits, minlength=n)
        values.append((odd % num_bits).astype(np.int32))
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.int32)
    offsets = np.zeros(len(fields) + 1, dtype=np.int32)
    np.cumsum(per_row, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(flat, type=pa.int32()))


def parity_bit_vectors(fields: pa.Array, widths: tuple[int, ...], seed: int) -> list[pa.Array]:
    """Per width the parities of every row's slots, eight to a byte, the lowest slot first; pairs are hashed once for all widths."""
    found = [[np.zeros((0, -(-width // 8)), dtype=np.uint8)] for width in widths]
    for _, n, blocks in row_chunks(fields, MAGNITUDES, seed, held=sum(widths)):
        hits = [np.zeros(n * width, dtype=np.uint8) for width in widths]  # counts wrap around at 256, which keeps their parity
        for rows, magnitudes in blocks:
            for width, counts in zip(widths, hits):
                np.add.at(counts, (magnitudes % np.uint32(width) + rows * width).ravel(), np.uint8(1))
        for width, counts, parts in zip(widths, hits, found):
            parts.append(np.packbits((counts & 1).reshape(n, width), axis=1, bitorder="little"))
    vectors = [np.concatenate(parts) for parts in found]
    ends = [np.arange(len(v) + 1, dtype=np.int32) * np.int32(v.shape[1]) for v in vectors]
    return [pa.Array.from_buffers(pa.binary(), len(v), [None, pa.py_buffer(e), pa.py_buffer(v)]) for v, e in zip(vectors, ends)]
