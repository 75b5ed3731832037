import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    # Made up for the test: insults, copies and a leaked benchmark item.
    words = lambda seed, n: " ".join(f"w{(seed * 7919 + i * 104729) % 100003}" for i in range(n))
    item = words(900, 30)
    clean = [(i, words(i, 80)) for i in range(60)]
    toxic = [(100 + i, words(100 + i, 60) + " scoundrel " + words(200 + i, 30)) for i in range(60)]
    near = [(300, words(1, 80) + " end"), (301, words(2, 80).replace(" ", "  "))]
    rows = clean + toxic + near + [(400, words(400, 20) + " " + item), (401, None), (402, ""), (None, words(5, 80)), (3, words(3, 80))]
    d = str(tmp_path)
    frame = lambda data, schema: spark.createDataFrame(data, schema)
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row string, _file int, _place int"
    frame([(i, t, "en", "s", 0, "x", None, 7) for i, t in rows], schema).write.parquet(f"{d}/documents.parquet")
    frame([(i, 1, int(100 <= i < 200)) for i, _ in rows if i], "doc_id bigint, quality int, toxic int").write.parquet(f"{d}/labels.parquet")
    frame([(1, item)], "item_id bigint, text string").write.parquet(f"{d}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{d}/documents.parquet"), []
    for name, stage in STAGES[:4]:
        after = stage(spark, docs, d)
        assert after.columns == docs.columns
        after.write.parquet(f"{d}/after {name}")
        docs = spark.read.parquet(f"{d}/after {name}")
        left.append([r.doc_id for r in docs.collect()])
    assert not any(i and 100 <= i < 200 for i in left[0]) and len(left[0]) == len(rows) - 60
    assert len(left[1]) == len(left[0]) - 4 and 301 in left[1]  # the longest copy stays
    assert len(left[2]) == len(left[1]) - 1
    assert 400 in left[2] and sorted(left[2], key=str) == sorted([*left[3], 400], key=str)
    packed = corpus_pipeline.run(spark, d)
    assert {r.doc_id for r in packed.collect()} == set(left[3])
