"""Namespaced terms, pairs, parity bits and feature vectors as DataFrame operators."""

from clicklens.operators import features as X
from test_hashing import ROW_SLOTS


def fields_df(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id bigint, fields array<string>")


def test_namespace_and_cross(spark):
    df = X.cross_features(X.namespace_features(fields_df(spark, [["a", "b"], [], ["", "é"]])))
    out = df.orderBy("id").collect()
    assert out[0].terms == ["f0_a", "f1_b"]
    assert out[0].pairs == ["f0_a;f0_a", "f0_a;f1_b", "f1_b;f0_a", "f1_b;f1_b"]
    assert out[1].terms == [] and out[1].pairs == []
    assert out[2].terms == ["f0_", "f1_é"]


def test_parity_bits_and_vectors(spark):
    df = fields_df(spark, [r for r, _ in ROW_SLOTS])
    bits = X.parity_hash(df).orderBy("id").collect()
    for (row, slots), got in zip(ROW_SLOTS, bits):
        assert [i for i, b in enumerate(got.bits) if b] == slots
        assert len(got.bits) == 24
    vecs = X.featurize(df).orderBy("id").collect()
    for (row, slots), got in zip(ROW_SLOTS, vecs):
        assert got.features == [1.0 if i in slots else 0.0 for i in range(24)]


def test_custom_width_matches_24_slots(spark):
    df = fields_df(spark, [r for r, _ in ROW_SLOTS])
    out = X.hashed_slots(df, num_bits=24, seed=42).orderBy("id").collect()
    assert [r.slots for r in out] == [s for _, s in ROW_SLOTS]


def test_pipeline_stage_round_trip(spark, tmp_dir):
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    rows = [(["a", "b"], 1.0), (["b", "a"], 0.0), (["a", "", "b"], 1.0), (["1", "x"], 0.0), (["1.0", "x"], 1.0), (["a"], 0.0)]
    df = spark.createDataFrame(rows, "fields array<string>, label double")
    model = Pipeline(stages=[X.InteractionHasher(), LogisticRegression(maxIter=5)]).fit(df)
    model.write().overwrite().save(f"{tmp_dir}/pipe")
    again = PipelineModel.load(f"{tmp_dir}/pipe")
    a = [r.probability.toArray().tolist() for r in model.transform(df).collect()]
    b = [r.probability.toArray().tolist() for r in again.transform(df).collect()]
    assert a == b
    feats = X.InteractionHasher().transform(df).select(vector_to_array("features").alias("f")).collect()
    assert [[i for i, v in enumerate(r.f) if v == 1.0] for r in feats][:2] == [[11, 13, 15, 16], [0, 4, 6, 18]]


def test_pairs_of_odd_terms(spark):
    cases = [["a", "b;c"], ["a\tb", "c"], [], [""], ["", ""], ["é", "$1", "\\"], None, ["x"]]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, terms array<string>")
    for i, terms, pairs in X.cross_features(rows).collect():
        assert pairs == (None if terms is None else [f"{x};{y}" for x in terms for y in terms]), cases[i]
