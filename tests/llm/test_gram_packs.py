"""Tests for compact n-gram serialization and shuffle file cleanup in line deduplication."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np

from tillhouse.llm.gram_packs import GRAM_DTYPE, KEY_BITS, pack_grams, unpack_grams
from tillhouse.sources.scratch import materialize, releasing_shuffles


def test_packed_grams_use_under_15_bytes_each_and_round_trip_by_bucket():
    rng = np.random.default_rng(1)
    grams = np.zeros(100_000, GRAM_DTYPE)
    for name, bits in {
        "key": KEY_BITS,
        "tag": 40,
        "length": 9,
        "start": 8,
        "pair": 16,
    }.items():
        grams[name] = rng.integers(2**bits, size=len(grams))
    grams["key"][:2], grams["start"][:50], grams["spread"][-70:] = (
        (0, 2**KEY_BITS - 1),
        -1,
        True,
    )
    packs = pack_grams(grams, 16)
    assert packs.nbytes < 15 * len(grams)
    duplicated = packs.take(np.repeat(np.argsort(packs["bucket"].to_numpy()), 2))
    buckets = list(unpack_grams([duplicated.slice(0, 5), duplicated.slice(5)]))
    assert [set(bucket["spread"]) for bucket in buckets] == [{True}] + 16 * [{False}]
    assert sorted(np.concatenate(buckets).tolist()) == sorted(2 * grams.tolist())


def test_grams_of_very_long_lines_round_trip():
    for size in (1, 255, 256, 65_535, 65_536, 2**24, 2**31 - 1):
        rows = [
            (size << 17, 2**40 - 1, size, start, 2**16 - 1, False)
            for start in (-1, size - 1)
        ]
        assert (
            np.concatenate(
                list(unpack_grams([pack_grams(np.array(rows, GRAM_DTYPE), 7)]))
            ).tolist()
            == rows
        )


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    with releasing_shuffles(spark):
        materialized_df = materialize(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert materialized_df.count() == 1000 and spark.conf.getAll == initial_conf
