"""Tests for versioned tables, append-only logs and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error

from airloom.functions.times import utc_date
from airloom.operators.upsert import upsert
from airloom.sources.files import CommitLog
from airloom.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from airloom.sources.tables import PERIOD_SETTING
from tests.made_up import arrow_table, at, make_df

SCHEMA = "id bigint, note string, time timestamp_ltz"
KEY = ["id", "time"]
MONTH = 31 * 24


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, list(values), SCHEMA)


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw", "notes", utc_date("time"))


@pytest.fixture
def log(warehouse):
    return warehouse.log("raw", "notes", SCHEMA, utc_date("time"))


def collect_notes(df):
    return sorted(row.note or "" for row in df.collect())


def test_merge_replaces_whole_rows_and_never_matches_null_keys(table, rows):
    table.merge(rows((1, "a", at(0)), (2, "b", at(MONTH)), (3, "c", None)), KEY)
    merged_df = table.merge(
        rows((1, None, at(0)), (3, "d", None), (4, "e", at(0))), KEY
    )
    assert {row.note: row.action for row in merged_df.collect()} == {
        None: "updated",
        "b": "kept",
        "c": "kept",
        "d": "inserted",
        "e": "inserted",
    }
    assert table.read().columns == ["id", "note", "time"]
    assert collect_notes(table.read()) == ["", "b", "c", "d", "e"]


@pytest.mark.parametrize(
    ("period", "untouched"), [("month", 1), ("week", 2), ("day", 3)]
)
def test_merge_rewrites_only_affected_partitions(spark, table, rows, period, untouched):
    spark.conf.set(PERIOD_SETTING, period)
    try:
        table.overwrite(rows(*((1, "old", at(24 * days)) for days in (0, 1, 7, 14))))
    finally:
        spark.conf.unset(PERIOD_SETTING)
    folders_before = set(table.folders())
    snapshot_df = table.read()
    table.merge(rows((1, "new", at(24))), KEY)
    assert len(folders_before & set(table.folders())) == untouched
    assert collect_notes(table.read()) == ["new", "old", "old", "old"]
    assert collect_notes(snapshot_df) == ["old"] * 4


def test_merge_with_empty_source_is_noop(table, rows):
    table.overwrite(rows((1, "a", at(0))))
    assert [row.action for row in table.merge(rows(), KEY).collect()] == ["kept"]
    assert table.version() == 1


def test_failed_write_preserves_previous_version(table, rows):
    table.overwrite(rows((1, "a", at(0))))
    failing_df = table.read().withColumn(
        "note", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        table.merge(failing_df, KEY)
    assert (table.version(), collect_notes(table.read())) == (1, ["a"])


def test_replace_groups_with_empty_source_deletes_groups(table, rows):
    table.overwrite(rows((1, "a", at(0)), (2, "b", None), (3, "c", None)))
    table.replace_groups(rows(), rows((1, "", at(0)), (2, "", None)).drop("note"))
    assert (collect_notes(table.read()), len(table.folders())) == (["c"], 1)


def test_replace_groups_rejects_rows_outside_target_groups(table, rows):
    table.overwrite(rows((1, "a", at(0)), (2, "b", at(MONTH))))
    with pytest.raises(ValueError, match="outside"):
        table.replace_groups(
            rows((3, "c", at(MONTH))), rows((1, "", at(0))).select("time")
        )
    assert collect_notes(table.read()) == ["a", "b"]


def test_published_tables_can_be_read_in_sql(spark, warehouse, table, rows):
    warehouse.overwrite(table, rows())
    assert spark.table("airloom_raw.notes").dtypes == rows().dtypes
    evolved_df = (
        rows((1, "a", at(0)), (2, "b", at(MONTH)))
        .drop("id")
        .withColumn("new one", lit(1))
    )
    warehouse.overwrite(table, evolved_df)
    published_df = spark.table("airloom_raw.notes").drop("time")
    assert published_df.columns == ["note", "new one", "id"]
    assert sorted(published_df.collect()) == [("a", 1, None), ("b", 1, None)]


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 10):
        assert commit_log.last_number() == version - 1
        commit_log.add(version, {"writer": "first"})
    with pytest.raises(FileExistsError):
        commit_log.add(9, {"writer": "second"})
    assert commit_log.read(9) == {"writer": "first"}


def test_log_append_skips_existing_keys(log, rows):
    assert log.read().count() == 0
    log.append_new(rows((1, "a", at(0)), (None, "b", None)), ["id"])
    log.append_new(
        rows((1, "again", at(0)), (None, "again", None), (2, "c", at(MONTH))), ["id"]
    )
    assert collect_notes(log.read()) == ["a", "b", "c"]
    assert collect_notes(log.read(near=rows((9, "", at(MONTH + 1))))) == ["c"]


def test_log_ignores_uncommitted_files_from_killed_job(log, rows):
    task_path = "_temporary/0/task_202501010000_0001_m_000000/period=2025-10-20"
    staging_dir = Path(log.path.removeprefix("file:"), task_path)
    staging_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table([(1, "a", at(0))], SCHEMA), staging_dir / "part-00000.parquet"
    )
    log.append_new(rows((1, "a", at(0))), ["id"])
    assert collect_notes(log.read()) == ["a"]


def test_scratch_scope_removes_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert spark.conf.get(CHECKPOINT_SETTING) in scoped_file
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_local_session_defaults_to_temp_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr("airloom.sources.scratch.CHECKPOINT_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with scratch_scope(spark):
        materialized_df = materialize(spark.range(3))
        assert materialized_df.count() == 3
        assert all("/airloom-" in path for path in materialized_df.inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


_KEYED_NOTES = st.dictionaries(st.integers(0, 5), st.none() | st.sampled_from("abc"))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(old=_KEYED_NOTES, new=_KEYED_NOTES)
def test_upsert_is_idempotent_and_matches_dict_update(spark, old, new):
    target_df, source_df = (
        make_df(spark, list(notes.items()), SCHEMA) for notes in (old, new)
    )
    upserted_df = upsert(
        upsert(target_df, source_df, ["id"]).drop("action"), source_df, ["id"]
    )
    assert sorted(upserted_df.select("id", "note").collect()) == sorted(
        (old | new).items()
    )
