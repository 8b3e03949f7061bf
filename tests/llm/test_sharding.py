import numpy as np

from tidewater.llm.sharding import assign_shards, jump_hash


def test_an_appended_shard_only_takes_rows():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    for shards in (1, 2, 7, 24, 100):
        old, new = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        moved = old != new
        assert set(new[moved]) <= {shards}
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.01
        counts = np.bincount(old, minlength=shards)
        assert old.max() < shards and counts.min() > 0.8 * counts.mean()


def test_slots_have_no_gaps(spark):
    rows = [(i % 900, f"t{i % 7}", i) for i in range(3000)] + [(None, None, None)] * 5
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, slot long"), "doc_id", 5).collect()
    assert len(got) == len(rows)
    shard_of = {}
    for r in got:
        assert shard_of.setdefault(r.doc_id, (r.shard, r.grown_shard)) == (r.shard, r.grown_shard)
        assert r.grown_shard in (r.shard, 5)
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long"), "doc_id", 3).collect() == []
