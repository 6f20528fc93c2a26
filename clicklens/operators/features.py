"""Feature engineering: namespaced terms, interaction pairs and the parity hashing trick.

The model sees every feature as a categorical string.  Value ``s`` at position
``i`` becomes the term ``f<i>_<s>``; every ordered pair of a row's terms
(self-pairs included) becomes ``x;y``; each pair is hashed into one of
``num_bits`` slots and *toggles* it, so a slot holds the parity of the pairs
that land there.

``namespace_features`` and ``cross_features`` expose the intermediate terms as
plain SQL array expressions.  The production path (``with_mask``) never builds
the n^2 pair strings: the Arrow UDF hashes pairs from the fields directly and
returns the slot parities packed into one BIGINT, which is also the compact
key the scoring and training aggregates group on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions import hashing as H

NUM_BITS = 24  # slot count of the click model's feature vector
SEED = 42  # hash seed of the click model


def namespace_terms(fields: Column) -> Column:
    """``f<i>_<value>`` for every field, in order; null fields count as empty text."""
    return F.transform(fields, lambda v, i: F.concat(F.lit("f"), i.cast("string"), F.lit("_"), F.coalesce(v, F.lit(""))))


def cross_terms(terms: Column) -> Column:
    """All n*n ordered pairs ``x;y`` of ``terms``, outer term varying slowest."""
    return F.flatten(F.transform(terms, lambda x: F.transform(terms, lambda y: F.concat(x, F.lit(";"), y))))


def namespace_features(df: DataFrame, col: str = "fields", out: str = "terms") -> DataFrame:
    """Add ``out``: each field tagged with its position."""
    return df.withColumn(out, namespace_terms(F.col(col)))


def cross_features(df: DataFrame, col: str = "terms", out: str = "pairs") -> DataFrame:
    """Add ``out``: all ordered pairwise interaction terms of ``col``."""
    return df.withColumn(out, cross_terms(F.col(col)))


def with_mask(df: DataFrame, col: str = "fields", num_bits: int = NUM_BITS, seed: int = SEED, out: str = "mask") -> DataFrame:
    """Add ``out``: the row's slot parities packed as a BIGINT (bit s = slot s)."""
    return df.withColumn(out, H.fields_mask(F.col(col), num_bits, seed))


def parity_hash(df: DataFrame, col: str = "fields", num_bits: int = NUM_BITS, seed: int = SEED, out: str = "bits") -> DataFrame:
    """Add ``out``: ``array<boolean>`` of slot parities of the row's interaction pairs."""
    return with_mask(df, col, num_bits, seed, "_mask").withColumn(out, H.mask_to_bits("_mask", num_bits)).drop("_mask")


def hashed_slots(df: DataFrame, col: str = "fields", num_bits: int | Sequence[int] = 1024, seed: int = SEED, out: str = "slots") -> DataFrame:
    """Add ``out``: ascending odd-parity slots for any slot-space width (sparse form).

    Several widths are hashed at once. Then ``out`` is a struct with one column ``bits_<width>`` each: the parities of all
    slots, eight to a byte, the lowest slot in the lowest bit of the first.
    """
    hashed = H.slot_list_udf(num_bits, seed) if isinstance(num_bits, int) else H.bit_vectors_udf(tuple(num_bits), seed)
    return df.withColumn(out, hashed(F.col(col)))


def to_feature_vector(df: DataFrame, col: str = "bits", out: str = "features") -> DataFrame:
    """Booleans to 1.0/0.0 doubles."""
    return df.withColumn(out, F.transform(F.col(col), lambda b: F.when(b, 1.0).otherwise(0.0)))


def featurize(df: DataFrame, col: str = "fields", num_bits: int = NUM_BITS, seed: int = SEED, as_vector: bool = False) -> DataFrame:
    """Training table: input columns minus ``col``, plus ``features`` (array of doubles or ML vector)."""
    out = with_mask(df, col, num_bits, seed, "_mask")
    feats = H.mask_to_features("_mask", num_bits)
    if as_vector:
        feats = array_to_vector(feats)
    return out.withColumn("features", feats).drop("_mask", col)


class InteractionHasher(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: ``array<string>`` fields -> dense 0/1 ML vector of slot parities.

    The same featurisation as ``featurize(as_vector=True)``, as a persistable
    ``pyspark.ml`` stage so a fitted ``Pipeline`` (hasher + classifier) can be
    saved and reloaded by scorers.
    """

    numBits = Param(Params._dummy(), "numBits", "number of hash slots", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "hash seed", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "fields", outputCol: str = "features", numBits: int = NUM_BITS, seed: int = SEED):
        super().__init__()
        self._setDefault(inputCol="fields", outputCol="features", numBits=NUM_BITS, seed=SEED)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bits = self.getOrDefault(self.numBits)
        out = with_mask(dataset, self.getInputCol(), bits, self.getOrDefault(self.seed), "_mask")
        return out.withColumn(self.getOutputCol(), array_to_vector(H.mask_to_features("_mask", bits))).drop("_mask")
