"""Test lookup table balance and stability, and the assignment of rows to shards."""

from collections import Counter

import pytest

from patronlake.llm import queries
from patronlake.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_df


def owners(shards, table_size):
    return [
        shards[shard_index] for shard_index in build_lookup_table(shards, table_size)
    ]


@pytest.mark.parametrize("count, size", [(1, 2), (7, 7), (10, 101), (256, 65_537)])
def test_shard_slot_counts_differ_by_at_most_one(count, size):
    slot_counts = Counter(owners(shard_names(count), size))
    assert (
        len(slot_counts) == count
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_other_slots():
    shards = shard_names(50)
    before = owners(shards, 65_537)
    after = owners(shards[:20] + shards[21:], 65_537)
    assert (
        sum(old not in (new, shards[20]) for old, new in zip(before, after))
        < 0.01 * 65_537
    )
    assert owners(shards[::-1], 65_537) == before


@pytest.mark.parametrize(
    "shards, size", [([], 7), (["a", "a"], 7), (["a"], 9), (list("abc"), 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_assigned_by_lookup_table(spark):
    ids = [*range(len(EDGE_CASE_TEXTS) - 4), 0, None, None, -(2**63)]
    rows = [
        (doc_id, text, "old", "old", "kept")
        for doc_id, text in zip(ids, EDGE_CASE_TEXTS)
    ]
    docs_df = create_df(
        spark,
        rows,
        "doc_id bigint, text string, shard string, slot string, owner string",
    )
    sharded_df = assign_shards(docs_df, shard_names(5), table_size=101)
    lookup_table = owners(shard_names(5), 101)
    sharded_rows = sharded_df.collect()
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert Counter(row.text for row in sharded_rows if row.owner == "kept") == Counter(
        EDGE_CASE_TEXTS
    )
    assert all(row.shard == lookup_table[row.slot] for row in sharded_rows)
    assert len({(row.doc_id, row.slot) for row in sharded_rows}) == len(set(ids))
    assert assign_shards(docs_df.limit(0), ["only"]).collect() == []


def test_written_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, map(str, range(200))), shard_names(4))
    write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(stored_df.select(*sharded_df.columns).collect()) == sorted(
        sharded_df.collect()
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_document_shards_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    sharded_df = queries.document_shards(spark, sample_dir)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "partitioning" not in plan
        and "Python" not in plan
    )
    assert sharded_df.count() == queries.read_texts(spark, sample_dir).count()
