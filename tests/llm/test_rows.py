import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagstream.llm.jaccard_join import near_duplicates
from tagstream.llm.rows import numbered
from tagstream.llm.surrogates import replace_personal_data

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def moving_splits(spark, monkeypatch):
    """Files are split in another way after each checkpoint, as when executors come and go."""
    frame, sizes = type(spark.range(0)), ["3000", "128m", "1000", "9000"] * 100
    plain = frame.checkpoint

    def checkpoint(self, *args, **kwargs):
        done = plain(self, *args, **kwargs)
        spark.conf.set(SPLIT, sizes.pop())
        return done

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    yield
    spark.conf.unset(SPLIT)


def text(i):
    return " ".join(f"w{(i * 7919 + k * 104729) % 100003}" for k in range(40))


def stored_docs(spark, path):
    # Made up for the test: each text twice, and an address in each.
    rows = [(i, f"{text(i // 2)} person{i // 2}@mail.example.com") for i in range(120)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.option("parquet.block.size", 2000).parquet(path)
    return spark.read.parquet(path)


def test_numbers_do_not_follow_the_splits(spark, tmp_path):
    docs = stored_docs(spark, f"{tmp_path}/a folder %20é")
    seen = []
    for size in ("128m", "1000"):
        spark.conf.set(SPLIT, size)
        seen.append({r.doc_id: r._row for r in numbered(docs, "doc_id").collect()})
    spark.conf.unset(SPLIT)
    assert seen[0] == seen[1] and len(set(seen[0].values())) == 120
    made = numbered(docs.select(F.explode(F.array("doc_id", "doc_id")).alias("n")), "n").collect()
    assert len({r._row for r in made}) == 240


def test_jobs_keep_to_their_rows_when_splits_move(spark, tmp_path, moving_splits):
    docs = stored_docs(spark, f"{tmp_path}/docs")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = [r.doc_id // 2 for r in stage(spark, docs, "").collect()]
        assert sorted(left) == list(range(60))
    near = near_duplicates(docs).collect()
    assert len(near) == 120 and all(r.class_id // 2 == r.doc_id // 2 for r in near)
    clean = replace_personal_data(docs, b"k").collect()
    assert len(clean) == 120 and all(r.n_replaced == 1 and "person" not in r.text for r in clean)
