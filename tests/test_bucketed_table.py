"""Tests for bucketed tables against a dict model, including replays and interrupted commits."""

import pytest

from tallydesk.schemas import INT, LONG, STRING, record
from tallydesk.sources.bucketed_table import (
    BucketedTable,
    HistoryTable,
    StagedCommitter,
    Upsert,
)
from tests.support import make_df, key_buckets, values

ROW_SCHEMA = record(key=STRING, week=INT, value=LONG)


def list_part_files(table_dir) -> set:
    return set(table_dir.glob("week=*/**/part-*"))


def test_upserts_match_dict_model_across_replays_partition_moves_and_deletes(
    spark, tmp_path
):
    table, expected = (
        BucketedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], "week"),
        {},
    )
    committer = StagedCommitter(spark, f"{tmp_path}/_changes", table)
    batches = [
        ({"a": (1, 1), "b": (2, 1), None: (1, 1)}, []),
        ({"a": (3, 2)}, ["a", "b"]),
        ({"c": (1, 3), None: (1, 3)}, []),
        ({}, [None]),
    ]
    for batch_id, (new_rows, replaced_keys) in enumerate(batches):
        new_df = make_df(
            spark, [(key, *row) for key, row in new_rows.items()], ROW_SCHEMA
        )
        old_df = make_df(
            spark, [(key, *expected.pop(key)) for key in replaced_keys], ROW_SCHEMA
        )
        with key_buckets(spark, batch_id + 1):
            result = committer.apply(
                str(batch_id), lambda: ([Upsert(table, new_df, old_df)], {"n": 1})
            )
        assert committer.apply(str(batch_id), pytest.fail) == result
        expected |= new_rows
        assert {key: tuple(row) for key, *row in table.read().collect()} == expected
    assert sorted(
        str(file.parent.relative_to(tmp_path)) for file in list_part_files(tmp_path)
    ) == [
        "week=1/bucket=0",
        "week=3/bucket=0",
    ]


def test_interrupted_multi_table_commit_completes_before_next_commit(spark, tmp_path):
    left, right = (
        BucketedTable(spark, f"{tmp_path}/{name}", ROW_SCHEMA, ["key"]) for name in "lr"
    )
    committer = StagedCommitter(spark, f"{tmp_path}/_c", left, right)
    df = make_df(spark, [("a", 1, 1)], ROW_SCHEMA)

    def raise_connection_error(*_):
        raise ConnectionError

    right.overwrite_from = raise_connection_error
    with pytest.raises(ConnectionError):
        committer.apply("both", lambda: ([Upsert(right, df), Upsert(left, df)], {}))
    assert (left.read().count(), right.read().count(), committer.outcome("both")) == (
        1,
        0,
        None,
    )
    del right.overwrite_from
    result = committer.apply("next", lambda: ([], {"rows": right.read().count()}))
    assert result == {"rows": 1, "follows": "both"} and left.read().count() == 1


def test_history_table_is_append_only_and_lookups_prune_partitions(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), ROW_SCHEMA, "key", "week")
    df = make_df(spark, [(f"k{n}", n % 3, n) for n in range(300)], ROW_SCHEMA)
    with key_buckets(spark, 4):
        history.add(df, 0)
    initial_files = list_part_files(tmp_path)
    for _ in range(2):
        history.add(df, 1)
    assert (
        initial_files < list_part_files(tmp_path)
        and len(list_part_files(tmp_path)) == 2 * 3 * 4
    )

    lookup_df = make_df(spark, [("k7", 1, None), ("k7", 9, None)], ROW_SCHEMA)
    assert values(history.read_matching(lookup_df), "value", "batch") == [
        (7, 0),
        (7, 1),
    ]
    pruned_df = history.read_around(lookup_df)
    assert len(pruned_df.inputFiles()) == 2 * 4
    assert len(set(values(pruned_df, "week", "bucket"))) == 1


def test_read_raises_when_interrupted_load_left_no_layout_file(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    df = make_df(spark, [("a",)], ROW_SCHEMA)
    table.replace(df)
    (tmp_path / "_layout.json").unlink()
    with pytest.raises(ValueError, match="load it again"):
        table.read_matching(df)
