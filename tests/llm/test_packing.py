import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagstream.llm.packing import best_fit, pack_documents, plan
from tagstream.llm.tokens import Encoder, tokenizer_file


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300)))
@settings(max_examples=150, deadline=None)
def test_plan_places_every_document_once_without_overlap(counts):
    used, ranks = {}, {n: [] for n in counts}
    for length, rank, number, first, offset in plan(counts, 64):
        ranks[length] += range(rank, rank + number)
        for s in range(first, first + number):
            used.setdefault(s, []).append((offset, length))
    assert all(sorted(ranks[n]) == list(range(c)) for n, c in counts.items())
    for own in used.values():
        own.sort()
        ends = [o + n for o, n in own]
        assert [o for o, _ in own] == [0, *ends[:-1]] and ends[-1] <= 64


def test_plan_is_close_to_the_volume_bound():
    rng = np.random.default_rng(0)
    lengths, counts = np.unique(rng.integers(1, 900, 50_000), return_counts=True)
    runs = plan(dict(zip(lengths.tolist(), counts.tolist())), 2048)
    assert max(r[3] + r[2] for r in runs) <= 1.002 * -(-(lengths * counts).sum() // 2048)


def test_word_memory_gives_the_tokenizers_ids():
    definition = tokenizer_file("word_bpe_49k.json")
    encode = Encoder(definition)
    rng = random.Random(4)
    pool = ["The", "THE", "don't", "it's.", "Éa", "éa", "ΣΑΣ", "İx", "字字", "a\x1cb", " ", "x y", "9²", "$$$", "word.%%%", "_a_", "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "ß", "q\x85r", "　", "ﬁ", "Ǆ", "a'"]
    texts = ["".join(rng.choice(pool) + rng.choice(["", " ", "\n", "  "]) for _ in range(12)) for _ in range(1500)]
    for t, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encode.tokenizer.encode(t, add_special_tokens=False).ids, t


def test_whole_documents_come_back_from_the_sequences(spark):
    definition = tokenizer_file("word_bpe_49k.json")
    texts = ["a few words"] * 50 + [None, "", "word " * 5000, "word " * 2047, "x"]
    df = spark.createDataFrame([(i, t, 7, 8) for i, t in enumerate(texts)], "doc_id int, text string, length int, offset int")
    rows = pack_documents(df, definition, with_ids=True).toPandas()
    tokenizer = Encoder(definition).tokenizer
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = [i for piece in own.ids for i in piece]
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == [2048 * k for k in range(len(own))]
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own.ids]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        ends = (own.offset + own.length).tolist()
        assert own.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(df.limit(0), definition).collect() == []
    with pytest.raises(ValueError):
        best_fit(spark.createDataFrame([(0,)], "length int"))
