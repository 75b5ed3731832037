import numpy as np

from tagstream.llm import additive_model, quality


def test_interactions_are_learned():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    label = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(int)  # neither feature tells anything alone
    model = additive_model.fit(x[:3000], label[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == label[3000:]).mean() > 0.95


def test_held_out_documents_are_told_apart(spark, data_root):
    scored = quality.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").toPandas()
    assert rows.predicted[rows.quality == 1].mean() > 0.97
    assert rows.predicted[rows.quality == 0].mean() < 0.2


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "a"), (2, "", "a"), (2, " \n", "a"), (None, "word " * 200_000, "a")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id bigint, quality int")
    for model in (quality.fit_on_labels(df, labels), quality.fit_on_labels(df, labels.limit(0))):
        assert all(0 <= r.quality <= 1 for r in quality.score_quality(df, model).collect())
        assert quality.score_quality(df.limit(0), model).collect() == []
