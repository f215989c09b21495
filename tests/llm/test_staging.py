"""Tests that staging writes its table and releases freed memory to the operating system."""

import os
import re
from pathlib import Path

import pytest

from airloom.llm import staging
from airloom.llm.staging import stage_to_parquet

# Keep every Nth block allocated to fragment the heap, so freed blocks sit between live ones.
KEEP_INTERVAL = 50


def resident_megabytes(pid):
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1])
        / 1024
    )


@pytest.fixture
def released_by_a_step(spark):
    staged_df = stage_to_parquet(spark.range(3))

    def measure_released_mb(pid):
        rss_before = resident_megabytes(pid)
        stage_to_parquet(staged_df)
        return rss_before - resident_megabytes(pid)

    return measure_released_mb


def test_releases_freed_python_memory(released_by_a_step):
    blocks = [b"x" * 50_000 for _ in range(4000)]
    blocks[:] = blocks[::-KEEP_INTERVAL]
    assert released_by_a_step(os.getpid()) > 100


def test_releases_freed_jvm_memory(spark, released_by_a_step):
    # Each Deflater uses at least 64 KB of resident off-heap memory.
    deflater_cls = spark._jvm.java.util.zip.Deflater
    deflaters = [deflater_cls() for _ in range(6000)]
    for i, deflater in enumerate(deflaters, 1):
        if i % KEEP_INTERVAL:
            deflater.end()
    assert released_by_a_step(spark._jvm.ProcessHandle.current().pid()) > 100


def test_writes_table_when_jvm_trim_command_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(staging, "_TRIM_COMMAND", "noSuchCommand")
    assert sorted(stage_to_parquet(spark.range(3)).collect()) == [(0,), (1,), (2,)]
