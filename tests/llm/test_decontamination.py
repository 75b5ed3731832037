import random

import pyarrow as pa

from tagstream.llm.decontamination import LeakIndex, LeakSettings, find_leaks


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        i = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[i : i + (kind != 0)] = ["new" + str(rng.randrange(10**6))] * (kind != 1)
    return words


def best_passage(doc, item):
    """Least edit distance of the item to any passage of the document."""
    row = [0] * (len(doc) + 1)
    for i, x in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(doc, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def search(items, docs):
    index = LeakIndex(list(range(len(items))), pa.array([" ".join(t) for t in items]), LeakSettings())
    return list(zip(*(c.tolist() for c in index.search(pa.array([" ".join(d) for d in docs])))))


def test_finds_all_that_brute_force_finds():
    rng = random.Random(2)
    item = lambda: ["w" + str(rng.randrange(3000)) for _ in range(rng.randrange(10, 60))]
    items = [item() for _ in range(40)]
    docs, planted = [], []
    for i in range(400):
        own = rng.randrange(len(items))
        n = rng.randrange(0, 1 + int(0.2 * len(items[own])))
        around = [item() + item(), item()]
        docs.append(around[0] + edited(items[own], n, rng) + around[1])
        planted.append((i, own))
    found = search(items, docs)
    for t, i, f, e in found:
        size = len(items[i])
        assert min(edit_distance(docs[t][f : f + n], items[i]) for n in range(size - e, size + e + 1)) == e <= 0.2 * size
    true = {(t, own, best_passage(docs[t], items[own])) for t, own in planted}
    assert all(e <= 0.2 * len(items[i]) for _, i, e in true) and len(true) == 400
    assert true <= {(t, i, e) for t, i, _, e in found}


def test_long_items_with_all_edits_allowed():
    rng = random.Random(3)
    word = lambda: "w" + str(rng.randrange(3000))
    for size in (30, 40, 59, 200, 400):
        item, k = [word() for _ in range(size)], size // 5
        spread = [word() + "x" if i % 5 == 2 and i < 5 * k else w for i, w in enumerate(item)]
        clustered = ["new"] * k + item[k:]
        shorter = item[: size // 4] + item[size // 4 + k :]
        longer = item[: size // 2] + ["new"] * k + item[size // 2 :]
        around = [word() for _ in range(50)]
        docs = [around + d + around for d in (spread, clustered, shorter, longer)]
        assert [(t, e <= k) for t, _, _, e in search([item], docs)] == [(t, True) for t in range(4)]


def test_recall_with_as_many_edits_as_allowed():
    rng = random.Random(9)
    word = lambda: "w" + str(rng.randrange(3000))
    for size in (10, 19, 27, 28, 55, 120):
        items = [[word() for _ in range(size)] for _ in range(200)]
        docs = [[word() for _ in range(30)] + edited(item, size // 5, rng) + [word() for _ in range(30)] for item in items]
        found = {(t, i) for t, i, _, _ in search(items, docs)}
        assert sum((i, i) in found for i in range(200)) >= 198


def test_short_items_and_scripts_without_spaces():
    items = [["Who", "wrote", "Faust?"], ["水の沸点は何度ですか。"], ["yes"]]
    docs = [["so", "who", "wrote", "Faust", "then"], ["who", "really", "wrote", "Faust"], ["問題:水の沸点は何℃ですか?答え"], ["水の味"]]
    assert [(t, i, e) for t, i, _, e in search(items, docs)] == [(0, 0, 0), (2, 1, 1)]


def test_odd_rows_and_empty_tables(spark):
    passage = "One two three, four five six seven eight nine ten."
    long = "filler " * 60_000 + passage.upper().replace(" ", "*** ") + " filler" * 10
    rows = [(1, None, 1), (2, "", 1), (3, long, 1), (3, passage, 1), (None, passage[:30], 1), (5, "filler", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([("a", passage), ("b", None), ("c", "two words")], "item_id string, text string")
    got = find_leaks(docs, items).collect()
    assert sorted(tuple(r) for r in got) == [(3, "a", 0, 0), (3, "a", 60_000, 0)]
    several = find_leaks(docs, items, LeakSettings(items_at_once=1)).collect()
    assert sorted(several) == sorted(got)
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []
