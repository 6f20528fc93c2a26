"""Arrow UDFs over the vectorised hash kernel.

Only the ``fields`` column crosses into Python, as Arrow batches; the result is
one 64-bit mask (or one sparse slot list) per row.  Everything around the UDF
stays JVM-side.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.functions import murmur
from clicklens.session import ship_code_by_value

# UDF closures pickle this package by value, so executors need no install of it.
ship_code_by_value()


@lru_cache(maxsize=None)
def parity_mask_udf(num_bits: int = 24, seed: int = 42):
    """UDF: ``array<string>`` fields -> BIGINT whose bit s is slot s's parity."""

    def parity_mask(fields: pa.Array) -> pa.Array:
        return pa.array(murmur.parity_masks(fields, num_bits, seed), type=pa.int64())

    return F.arrow_udf(parity_mask, "bigint")


@lru_cache(maxsize=None)
def slot_list_udf(num_bits: int, seed: int):
    """UDF: ``array<string>`` fields -> ascending ``array<int>`` of odd-parity slots."""

    def slot_list(fields: pa.Array) -> pa.Array:
        return murmur.parity_slot_lists(fields, num_bits, seed)

    return F.arrow_udf(slot_list, "array<int>")


@lru_cache(maxsize=None)
def bit_vectors_udf(widths: tuple[int, ...], seed: int):
    """UDF: ``array<string>`` fields -> struct with the packed slot parities at each width, named ``bits_<width>``."""
    names = [f"bits_{width}" for width in widths]

    def bit_vectors(fields: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(murmur.parity_bit_vectors(fields, widths, seed), names)

    return F.arrow_udf(bit_vectors, f"struct<{', '.join(f'{name}: binary' for name in names)}>")


def fields_mask(fields: Column, num_bits: int = 24, seed: int = 42) -> Column:
    """Parity mask of a row's interaction terms (see ``murmur.parity_masks``)."""
    return parity_mask_udf(num_bits, seed)(fields)


def _unpack_sql(mask_col: str, num_bits: int, as_double: bool) -> str:
    one = "CAST((shiftright(`{m}`, {s}) & 1) AS DOUBLE)" if as_double else "((shiftright(`{m}`, {s}) & 1) = 1)"
    return "array(" + ", ".join(one.format(m=mask_col, s=s) for s in range(num_bits)) + ")"


def mask_to_bits(mask: Column | str, num_bits: int = 24) -> Column:
    """Mask -> ``array<boolean>`` of ``num_bits`` slots, slot order."""
    if isinstance(mask, str):
        return F.expr(_unpack_sql(mask, num_bits, False))
    return F.transform(F.sequence(F.lit(0), F.lit(num_bits - 1)), lambda s: F.shiftright(mask, s).bitwiseAND(1) == 1)


def mask_to_features(mask: Column | str, num_bits: int = 24) -> Column:
    """Mask -> ``array<double>`` of 1.0/0.0 per slot, slot order."""
    if isinstance(mask, str):
        return F.expr(_unpack_sql(mask, num_bits, True))
    return F.transform(F.sequence(F.lit(0), F.lit(num_bits - 1)), lambda s: F.shiftright(mask, s).bitwiseAND(1).cast("double"))
