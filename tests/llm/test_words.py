import random

import pyarrow as pa

from tagstream.llm.words import split_words


def test_words_and_runs_match_plain_splitting():
    rng = random.Random(1)
    texts = ["".join(rng.choice("abé \n\t字") for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "   ", "a", "b"]
    array = pa.array(["cut off", *texts])[1:]  # an array that starts inside its buffer
    words = split_words(array)
    flat = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    plain = [[w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w] for t in texts]
    assert flat == [w for ws in plain for w in ws]
    assert words.counts.tolist() == [len(ws) for ws in plain]
    assert len(set(words.hashes.tolist())) == len(set(flat))
    at, hashes = words.runs(3)
    runs = [tuple(ws[i : i + 3]) for ws in plain for i in range(len(ws) - 2)]
    assert [tuple(flat[i : i + 3]) for i in at] == runs
    assert len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))
