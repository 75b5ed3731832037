import random
import re

import pytest

from tagstream.llm.substring_dedup import RepeatSettings, remove_repeats

SCHEMA = "doc_id bigint, text string, _row string, _text int"


def expected(rows, size):
    """rows: (doc_id, text) in the order that decides which window is earlier."""
    seen, out = set(), []
    for doc_id, text in rows:
        words = re.findall("[^ \t-\r]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("share", [4000, 20])
def test_matches_brute_force(spark, share):
    rng = random.Random(share)
    word = lambda: rng.choice(["é", "b\0", "字", "d", "e.", "f"]) + str(rng.randrange(40))
    common = [[word() for _ in range(n)] for n in (20, 25, 60)]
    texts = []
    for _ in range(150):
        text = [word() for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            text += rng.choice(common) + [word() for _ in range(rng.randrange(10))]
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    texts += [None, "", " \t", "again " * 30_000, texts[3], texts[3]]
    rows = list(enumerate(texts)) + [(None, texts[4])]
    shuffled = rng.sample(rows, len(rows))
    df = spark.createDataFrame([(i, t, "", 1) for i, t in shuffled], SCHEMA).repartition(4).checkpoint()
    got = remove_repeats(df, RepeatSettings(heavy_share=share, bucket_bytes=2000))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, 20)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
