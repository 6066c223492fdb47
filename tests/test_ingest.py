"""Tests for ingesting landing files. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
)

from tests.support import assert_rows, write_landing_file, collect_rows, settings
from tillhouse.streaming.columns import (
    RESCUED_DATA_COLUMN,
    SchemaEvolutionPolicy,
    NewFieldMode,
)
from tillhouse.streaming.delimited import DelimitedFormat
from tillhouse.streaming.formats import (
    JsonLinesFormat,
    TextLinesFormat,
    FixedSchemaFormat,
)
from tillhouse.streaming.ingest import (
    FileSource,
    file_format,
    start_foreach_batch,
    load_new_files,
)


@pytest.fixture
def load(lakehouse, tmp_path):
    """Return a helper that ingests new files from ``tmp_path`` and selects from the full table."""

    def load_and_select(source_format, *columns, **options):
        table = lakehouse.bronze_table("feed")
        source = FileSource(str(tmp_path), source_format)
        load_new_files(source, table, lakehouse.checkpoint("feed"), **options)
        return table.read().select(*columns)

    return load_and_select


def test_loads_each_file_once_with_lineage_regardless_of_age(load, tmp_path):
    write_landing_file(tmp_path, "landed_on=2024-05-06/a+b c.txt", "one\n\n")
    load(TextLinesFormat())
    write_landing_file(tmp_path, "late.txt.gz", gzip.compress(b"one\n"))
    os.utime(tmp_path / "late.txt.gz", (0, 1_000_000_000))
    load(TextLinesFormat(), extra_columns={"sender": lit("depot")})
    first_lineage = ("a+b c.txt", date(2024, 5, 6), None)
    assert_rows(
        load(TextLinesFormat(), "value", "source_file", "landed_on", "sender"),
        [
            ("one", *first_lineage),
            ("", *first_lineage),
            ("one", "late.txt.gz", date(2001, 9, 9), "depot"),
        ],
    )


def test_batch_written_before_crash_is_not_duplicated_on_restart(
    spark, lakehouse, load, tmp_path
):
    write_landing_file(tmp_path, "a.txt", "one\n")

    def append_and_fail(batch_df, progress):
        lakehouse.bronze_table("feed").append(batch_df, progress)
        raise RuntimeError("power cut")

    stream_df = FileSource(str(tmp_path), TextLinesFormat()).open(spark)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_foreach_batch(
            stream_df, lakehouse.checkpoint("feed"), append_and_fail
        ).awaitTermination()
    write_landing_file(tmp_path, "b.txt", "two\n")
    assert_rows(load(TextLinesFormat(), "value"), [("one",), ("two",)])


def test_new_json_fields_become_string_columns_without_data_loss(load, tmp_path):
    write_landing_file(tmp_path, "1.json", '{"id": 1, "code": 7}\n\n{"id": 2, "co\n')
    load(JsonLinesFormat())
    write_landing_file(
        tmp_path,
        "2.json",
        '{"id": 3, "code": "007", "tags": [1], "ID": 4, "landed_on": "x"}\n',
    )
    assert_rows(
        load(JsonLinesFormat(), "id", "code", "tags", RESCUED_DATA_COLUMN),
        [
            ("1", "7", None, None),
            (None, None, None, r'{"_corrupt_record":"{\"id\": 2, \"co"}'),
            ("3", "007", "[1]", '{"ID":"4","landed_on":"x"}'),
        ],
    )


@pytest.mark.parametrize(
    ("policy", "rescued"),
    [
        (
            SchemaEvolutionPolicy("id int", NewFieldMode.RESCUE),
            '{"id":"one","new":"true"}',
        ),
        (SchemaEvolutionPolicy("id int", NewFieldMode.IGNORE), '{"id":"one"}'),
    ],
)
def test_schema_mismatches_are_rescued_according_to_policy(
    load, tmp_path, policy, rescued
):
    write_landing_file(
        tmp_path, "1.json", '{"id": 1}\n{"id": "one", "new": true, "new": true}\n'
    )
    assert_rows(
        load(JsonLinesFormat(policy), "id", RESCUED_DATA_COLUMN),
        [(1, None), (None, rescued)],
    )


def test_fail_mode_resumes_after_new_fields_are_declared(load, tmp_path):
    write_landing_file(tmp_path, "1.json", '{"id": 1, "new": 2}\n')
    with pytest.raises(StreamingQueryException, match="new fields"):
        load(JsonLinesFormat(SchemaEvolutionPolicy("id int", NewFieldMode.FAIL)))
    updated_format = JsonLinesFormat(
        SchemaEvolutionPolicy("id int, new int", NewFieldMode.FAIL)
    )
    assert_rows(load(updated_format, "id", "new"), [(1, 2)])


def test_each_csv_file_is_parsed_with_its_own_header(load, tmp_path):
    write_landing_file(tmp_path, "1.csv", '\ufeffid,name\r\n1," a,""b""\nc"\r\n')
    write_landing_file(tmp_path, "2.csv", 'zip,"name",id\n007,d,2\n008,,x\n')
    write_landing_file(tmp_path, "3.csv", "id,name\n3,e,surplus\n")
    write_landing_file(tmp_path, "header only.csv", "id,name\n")
    write_landing_file(tmp_path, "empty.csv", "")
    assert_rows(
        load(
            DelimitedFormat(",", SchemaEvolutionPolicy("id int")),
            "id",
            "name",
            "zip",
            RESCUED_DATA_COLUMN,
        ),
        [
            (1, ' a,"b"\nc', None, None),
            (2, "d", "007", None),
            (None, None, "008", '{"id":"x"}'),
            (3, "e", None, '{"_corrupt_record":"3,e,surplus"}'),
        ],
    )


def test_duplicate_empty_and_reserved_header_names_preserve_values(load, tmp_path):
    write_landing_file(tmp_path, "1.csv", "id,ID,,a.b c,source_file\n1,2,3,4,5\n")
    df = load(
        DelimitedFormat(),
        "id",
        "ID_1",
        "_2",
        "`a.b c`",
        "source_file",
        RESCUED_DATA_COLUMN,
    )
    assert_rows(df, [("1", "2", "3", "4", "1.csv", '{"source_file":"5"}')])


def test_large_csv_is_split_unless_it_would_corrupt_a_record(spark, load, tmp_path):
    content = "id\tnote\n" + "".join(f'{n}\t"a\t""b"""\n' for n in range(2_000))
    write_landing_file(tmp_path, "plain.tsv", content + "last\trow\n")
    write_landing_file(tmp_path, "spanning.tsv", content + 'last\t"two\nlines"\n')
    write_landing_file(tmp_path, "nulls.tsv", content + "\t\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "12k"}):
        extra_columns = {"task": spark_partition_id()}
        df = load(
            DelimitedFormat("\t"),
            "source_file",
            "note",
            "task",
            extra_columns=extra_columns,
        )
    file_stats_df = df.groupBy("source_file").agg(
        count("*"), count_if(col("note") == 'a\t"b"'), count_distinct("task") > 1
    )
    assert sorted(collect_rows(file_stats_df)) == [
        ("nulls.tsv", 2_001, 2_000, True),
        ("plain.tsv", 2_001, 2_000, True),
        ("spanning.tsv", 2_001, 2_000, False),
    ]


def test_multiline_records_are_reassembled_across_splits_in_parallel(
    spark, load, tmp_path
):
    notes = {n: 'a "b"\n' * (n % 4) + "end" for n in range(1_500)} | {
        700: "long\n" * 3_000 + "."
    }
    escaped = {n: note.replace('"', '""') for n, note in notes.items()}
    write_landing_file(
        tmp_path,
        "1.csv",
        "id,note\n" + "".join(f'{n},"{note}"\n' for n, note in escaped.items()),
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        csv_format = DelimitedFormat(",", SchemaEvolutionPolicy("id int"))
        extra_columns = {"task": spark_partition_id()}
        df = load(csv_format, "id", "note", "task", extra_columns=extra_columns)
    assert_rows(df.select("id", "note"), notes.items())
    assert len(set(collect_rows(df, "task"))) > 1


def test_loads_parquet_files(spark, load, tmp_path):
    spark.range(2, numPartitions=1).write.parquet(f"{tmp_path}/landed_on=2024-05-06")
    df = load(FixedSchemaFormat("parquet", "id bigint"), "id", "landed_on")
    assert_rows(df, [(0, date(2024, 5, 6)), (1, date(2024, 5, 6))])


@pytest.mark.parametrize("split_size", ["128m", "8k"])
def test_malformed_csv_loses_no_rows_at_any_split_size(
    spark, load, tmp_path, split_size
):
    def make_csv_body(overrides):
        return "".join(overrides.get(n, f"{n},fine") + "\n" for n in range(2_000))

    write_landing_file(tmp_path, "ends.csv", "ID,Note\r\n" + make_csv_body({}))
    write_landing_file(
        tmp_path,
        "stray.csv",
        "id,note\n" + make_csv_body({3: '3,"a" "b', 4: '4,5" nail', 5: '5,"a"b'}),
    )
    write_landing_file(
        tmp_path, "unclosed.csv", "id,note\n" + make_csv_body({0: '0,"cut'})
    )
    write_landing_file(
        tmp_path,
        "twice.csv",
        "id,note\n" + make_csv_body({1: '1,"cut', 1_500: '1500,"cut'}),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        csv_format = file_format("csv", {}, "id int, note string")
        partition_id = spark_partition_id()
        df = load(csv_format, "*", extra_columns={"task": partition_id})
    file_stats_df = df.groupBy("source_file").agg(
        count("*"), count_distinct("task") > 1
    )
    assert {row[1:] for row in collect_rows(file_stats_df)} == {
        (2_000, split_size == "8k")
    }
    corrupt_records = ['3,"a" "b', '5,"a"b', '0,"cut', '1,"cut', '1500,"cut']
    rescued = collect_rows(df.filter("id IS NULL OR note IS NULL"), RESCUED_DATA_COLUMN)
    assert sorted(json.loads(text)["_corrupt_record"] for (text,) in rescued) == sorted(
        corrupt_records
    )


@pytest.mark.parametrize(
    ("name", "options", "content"),
    [
        (
            "csv",
            {"sep": "||", "header": False, "quote": "'"},
            "1||'é,'||2024-03-05T10:00\r",
        ),
        (
            "csv",
            {"encoding": "UTF-16"},
            'id,name,at\r\n1,"é,",2024-03-05T10:00'.encode("utf-16"),
        ),
        (
            "csv",
            {"delimiter": ";", "comment": "#", "timestampFormat": "dd.MM.yyyy HH"},
            "# note\nid;name;at\n1;é,;05.03.2024 10\n",
        ),
        (
            "json",
            {"multiLine": True},
            '[{"id": 1,\n"name": "é,", "at": "2024-03-05T10:00"}\n]',
        ),
        (
            "json",
            {"allowSingleQuotes": True, "encoding": "ISO-8859-1"},
            "{'id': 1, 'name': 'é,', 'at': '2024-03-05T10:00'}".encode("latin-1"),
        ),
    ],
)
def test_reader_options_apply_to_headers_and_records(
    load, tmp_path, name, options, content
):
    write_landing_file(tmp_path, "file", content)
    source_format = file_format(name, options, "id int, name string, at timestamp")
    df = load(source_format, "id", "name", "at", RESCUED_DATA_COLUMN)
    assert_rows(df, [(1, "é,", datetime(2024, 3, 5, 10), None)])


def test_wide_records_keep_all_fields_and_fail_above_max_columns(load, tmp_path):
    write_landing_file(
        tmp_path, "1.json", json.dumps({f"field_{n}": n for n in range(1_000)})
    )
    with pytest.raises(StreamingQueryException, match="Over 10 fields, such as"):
        load(JsonLinesFormat(SchemaEvolutionPolicy(max_columns=10)))
    write_landing_file(tmp_path, "2.json", '{"loyalty_tier": "gold"}')
    assert_rows(
        load(JsonLinesFormat(), "field_999", "loyalty_tier"),
        [("999", None), (None, "gold")],
    )


def test_supports_source_archiving_but_rejects_max_file_age(spark, lakehouse, tmp_path):
    source_dir = f"{tmp_path}/inbox"
    table = lakehouse.bronze_table("feed")
    with pytest.raises(ValueError, match="would skip late files"):
        FileSource(
            source_dir, TextLinesFormat(), stream_options={"maxFileAge": "1d"}
        ).open(spark)
    archive_options = {
        "cleanSource": "archive",
        "sourceArchiveDir": f"{tmp_path}/loaded",
    }
    with settings(spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}):
        for name in "abc":
            write_landing_file(source_dir, f"landed_on=2024-05-06/{name}", name)
            source = FileSource(
                source_dir, TextLinesFormat(), stream_options=archive_options
            )
            load_new_files(source, table, lakehouse.checkpoint("feed"))
    assert "a" not in os.listdir(f"{source_dir}/landed_on=2024-05-06")
    assert_rows(table.read().select("value"), zip("abc"))


def test_load_does_not_change_session_conf(spark, load, tmp_path):
    write_landing_file(tmp_path, "a.txt", "one\n")
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        spark.conf.unset("spark.sql.files.openCostInBytes")
        original_conf = spark.conf.getAll
        load(TextLinesFormat())
        assert spark.conf.getAll == original_conf
