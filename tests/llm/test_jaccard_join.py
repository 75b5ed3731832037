import random

from tagstream.llm.jaccard_join import JoinSettings, near_duplicates

SCHEMA = "doc_id bigint, text string, class_id string, n_links int"


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)}


def expected(texts):
    """Links of each text, and the smallest text number its links lead to, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    near = [[j for j in range(len(sets)) if j != i and len(a & sets[j]) >= 0.8 * len(a | sets[j])] for i, a in enumerate(sets)]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(sets))]
    return [len(n) for n in near], root


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "w" + str(rng.randrange(5000))
    texts = []
    for size in (1, 2, 5, 40, 150):  # the last group is larger than a block
        base = [word() for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(200)] = word()
            texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(60)) for _ in range(60)]
    return texts + ["a b", "a  b", "b a", None, "", texts[0], texts[0] + " more", "long " * 30_000]


def test_matches_comparing_all_pairs(spark):
    texts = made_up_texts()
    links, root = expected(texts)
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA).repartition(4).checkpoint()
    got = near_duplicates(df, JoinSettings(recall=0.9999, small=10, block=32)).toPandas().sort_values("doc_id")
    assert got.n_links.tolist() == links
    groups = {}
    for r, c in zip(root, got.class_id):
        groups.setdefault(r, set()).add(c)
    assert all(len(c) == 1 for c in groups.values()) and len(set.union(*groups.values())) == len(groups)
    assert got.kept.sum() == len(groups)


def test_odd_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "one two", "", 0), (3, "one two", "", 0), (3, "other", "", 0)], SCHEMA)
    assert sorted(r.n_links for r in near_duplicates(df).collect()) == [0, 1, 1]
    assert near_duplicates(df.limit(0)).collect() == []
