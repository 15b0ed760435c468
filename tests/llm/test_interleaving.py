"""Shards with the mixture of the whole, on small made-up rows."""

from collections import Counter

import pytest

from candlewick.llm import interleaving as module
from candlewick.llm.interleaving import interleaved_shards, write_shards

SCHEMA = "doc_id long, source string, shard string, _bucket int, `a.b` string"


@pytest.fixture(params=[1 << 16, 50])
def rows(spark, request, monkeypatch):
    monkeypatch.setattr(module, "BUCKET_ROWS", request.param)
    sources = ["big"] * 500 + ["small"] * 33 + [None] * 100 + [""] * 7 + ["one"]
    return spark.createDataFrame([(k, s, "x", 1, "y" * (k % 3)) for k, s in enumerate(sources)] + [(None, "big", "x", 1, None)] * 5, SCHEMA)


def test_every_shard_has_the_mixture(rows):
    found = interleaved_shards(rows, 6).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == 646 and set(sizes) == set(range(6)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == k) == list(range(n)) for k, n in sizes.items())
    by_source = Counter((r.source, r.shard) for r in found)
    for source, n in Counter(r.source for r in found).items():
        assert all(abs(by_source[source, k] - n / 6) <= 2 for k in range(6))
    again = interleaved_shards(rows.repartition(5), 6).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in found}
    assert {(r.doc_id, r.slot) for r in interleaved_shards(rows, 6, seed=1).collect()} != {(r.doc_id, r.slot) for r in found}


def test_written_shards_and_few_rows(spark, rows, scratch_dir):
    write_shards(interleaved_shards(rows, 3), f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards/shard=1").count() == 215
    assert interleaved_shards(rows.limit(0), 3).count() == 0
    assert sorted(r.shard for r in interleaved_shards(rows.where("source = 'one'"), 3).collect()) == [0]
