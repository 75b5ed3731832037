import hashlib
import random
import re

from tagstream.llm import exact_dedup
from tagstream.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id bigint, text string, _name string, keep_id int"


def expected(rows):
    groups = {}
    for i, (doc_id, text, *_) in enumerate(rows):
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id, i))
    out = []
    for key, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0, m[3]))
        sha = hashlib.sha256(key.encode()).hexdigest()
        out += [(m[2], keep[2], len(members), sha) for m in members]
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()), key=str)


def test_matches_brute_force_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", 4)  # so that short texts take several levels
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é\n") for _ in range(rng.choice([0, 1, 3, 9, 40]))) for _ in range(150)]
    texts += [None, "", " \t", "x" * 900, "x " * 900, "x" * 901, *["same text"] * 90, "same  text"]
    rows = [(i if i % 50 else None, t, "n", 1) for i, t in enumerate(texts)] + [(7, texts[7], "n", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()
    got = exact_duplicates(df)
    assert found(got) == expected(rows)
    assert got.where("kept").count() == len({re.sub("[ \t-\r]", "", t or "") for t in texts})


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
