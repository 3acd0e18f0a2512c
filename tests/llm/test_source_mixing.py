from collections import Counter

import pytest

from fieldscope.llm import source_mixing as m


def check_shares(spark, weights, n_slots):
    """Deal the first slots; every source must stay within a block of its exact target all along."""
    total = sum(weights.values())
    rows = [(source, weight, int(n_slots * weight / total) + 2) for source, weight in weights.items()]
    got = m.schedule(spark.createDataFrame(rows, "source string, weight double, blocks long")).collect()
    assert Counter(r["source"] for r in got) == {source: n for source, weight, n in rows if weight}
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in got)
    turns = {r["slot"]: r["source"] for r in got}
    assert len(turns) == len(got) and set(range(n_slots)) <= set(turns)
    taken = Counter()
    for slot in range(n_slots):
        taken[turns[slot]] += 1
        assert all(abs(taken[s] - (slot + 1) * w / total) < 1 + 1e-6 for s, w in weights.items())


def test_every_source_stays_within_a_block_of_its_target(spark):
    check_shares(spark, {"a": 5.0, "b": 2.9, None: 2.0, "c": 0.1, "out": 0.0}, 1000)


def test_shares_hold_over_many_slots(spark):
    # No weight is a round share of the mix, and one is far below a thousandth.
    check_shares(spark, {"a": 2 ** 0.5, "b": 1.0, "c": 3 ** 0.5 / 10, "d": 0.0007}, 20_000)


def test_a_hot_source_keeps_its_share_beside_many_small_ones(spark):
    check_shares(spark, {"hot": 30.0} | {f"s{k}": 1.0 for k in range(1500)}, 1530)


def test_large_corpora_get_larger_blocks(docs, monkeypatch):
    monkeypatch.setattr(m, "BLOCK_CHARS", 1)
    monkeypatch.setattr(m, "MAX_BLOCKS", 50)
    got = m.mix(docs).where("slot IS NOT NULL").collect()
    assert 10 < len({(r["source"], r["block"]) for r in got}) <= 50 + 4
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in got)


def test_all_documents_get_a_slot_in_their_window(docs, rows, monkeypatch):
    monkeypatch.setattr(m, "BLOCK_CHARS", 500)
    monkeypatch.setattr(m, "PART_CHARS", 3000)
    got = m.mix(docs).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((r[0], r[1]) for r in rows)
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in got)
    blocks = {(r["source"], r["block"]): r["slot"] for r in got}
    assert len(set(blocks.values())) == len(blocks)


def test_sources_without_a_target_come_last(spark, docs):
    targets = spark.createDataFrame([("s0", 1.0)], "source string, weight double")
    got = m.mix(docs, targets).collect()
    assert {r["source"] for r in got if r["slot"] is None} == {"s1", "s2", None}
    assert {r["source"] for r in got if r["slot"] is not None} == {"s0"}


@pytest.mark.parametrize("with_targets", [False, True])
def test_empty_table(spark, no_docs, with_targets):
    targets = spark.createDataFrame([("s0", 1.0)], "source string, weight double") if with_targets else None
    assert m.mix(no_docs, targets).count() == 0
