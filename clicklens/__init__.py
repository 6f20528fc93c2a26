"""clicklens: click-model featurisation, scoring and per-minute auPRC monitoring on Spark.

The package turns timestamped impression logs into hashed feature-interaction
vectors, fits and applies a logistic-regression click model, reports the
cumulative area under the precision-recall curve at every whole minute, and
keeps that series in a keyed metrics table with upserts, range scans and JSON
export, in batch and as a stream.  Every function takes and returns Spark
DataFrames; the only Python on the executors is the vectorised string hash.
"""

__version__ = "0.1.0"
