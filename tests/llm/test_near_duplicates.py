import random
import re

import pytest

from tidewater.llm.near_duplicates import near_duplicates


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    n = min(words, len(found))
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)}


def brute_force(rows, words, threshold):
    sets = {i: shingle_set(t, words) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def invented_texts():
    """Made-up texts: copies, chains of small edits, unrelated texts and odd ones."""
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgé", k=4))
    texts = [None, "", " \n\t", "one", "One", "one two", "  x", "word " * 3000]
    for size in (12, 40, 150, 400):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 2, 4, 8, 16):
            base = list(base)
            for _ in range(edits):
                base[random.randrange(size)] = word()
            texts.append(" ".join(base))
            texts.append(" ".join(base).upper())
    texts += [" ".join(word() for _ in range(30)) for _ in range(30)]
    random.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words,threshold,tile", [(3, 85, 1 << 21), (5, 80, 1 << 21), (3, 85, 300)])
def test_equals_brute_force(spark, words, threshold, tile):
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, tile int")
    got = near_duplicates(docs, words=words, threshold=threshold, tile_shingles=tile).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, words, threshold)


def test_repeated_and_null_ids_are_returned(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    got = sorted(near_duplicates(docs, words=3, threshold=85).collect(), key=str)
    assert [(r.id, r.component_id, r.kept) for r in got] == [(1, 1, True)] * 2 + [(None, None, True)] * 2


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
