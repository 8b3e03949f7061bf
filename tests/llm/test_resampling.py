import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.resampling import bucket_counts, extend_checksums, rank_highest, resampled_documents
from tidewater.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def by_hand(docs, benchmark):
    """Every document's features, weight, score and rank, straight from their definition."""
    s, t = (Counter(bucket(w) for text in texts for w in words(text)) for texts in ([x for _, x in docs], benchmark))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    rows = []
    for i, text in docs:
        found = words(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in found)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-r[3], r[0]) for r in rows if r[1] >= 20)
    rank = {i: n for n, (_, i) in enumerate(able[: 10 * len(able) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_equals_the_definition(spark, small_folder):
    docs = [tuple(r) for r in read_table(spark, small_folder, "documents").select("doc_id", "text").collect()]
    benchmark = [r.text for r in read_table(spark, small_folder, "benchmark").collect()]
    got = sorted(tuple(r) for r in resampled_documents(spark, small_folder).collect())
    assert got == by_hand(docs, benchmark) and any(r[4] for r in got)


def test_runs_of_words(spark):
    texts = ["A b, c", "a", None, "", "é1 x" + "y" * 300]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, bucket string")
    want = Counter()
    for text in texts:
        found = words(text)
        want.update(bucket(" ".join(found[i : i + n])) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    got = bucket_counts(docs, longest_run=3)
    assert {int(b): int(got[b]) for b in np.flatnonzero(got)} == want


def test_checksums_go_on():
    data = np.frombuffer(b"tide and time" + b"z" * 100, np.uint8)
    start, end = np.array([0, 5, 9, 9, 3]), np.array([4, 8, 113, 13, 3])
    before = np.array([0, 7, 9, 1 << 31, 5], np.uint32)
    want = [zlib.crc32(data[a:b].tobytes(), int(c)) for a, b, c in zip(start, end, before)]
    assert extend_checksums(before, data, start, end).tolist() == want


@pytest.mark.parametrize("count", [0, 1, 30, 299, 300, 1000])
@pytest.mark.parametrize("values", [3, 10**6])
def test_ranks_with_ties_and_repeated_rows(spark, count, values):
    random.seed(count)
    rows = [(random.randrange(250), random.randrange(values)) for _ in range(300)]
    got = rank_highest(spark.createDataFrame(rows, "id long, score long"), count, width=0.001).collect()
    assert sorted((r.id, r.score) for r in got) == sorted(rows)
    ranked = sorted((r.rank, -r.score, r.id) for r in got if r.rank)
    assert [r[0] for r in ranked] == list(range(1, min(count, 300) + 1))
    assert [r[1:] for r in ranked] == sorted((-s, i) for i, s in rows)[:count]
