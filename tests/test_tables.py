"""Test table state after each write mode, including failed and retried writes."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import (
    get_archive_dir,
    assert_rows,
    with_task_failure,
    create_dataframe,
    write_landing_file,
)
from tillhouse.plans.archive import Archive
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.sources import storage
from tillhouse.sources.export import export_csv, read_export
from tillhouse.sources.keyed import id_range_partitioning
from tillhouse.sources.tables import SnapshotTable
from tillhouse.sources.upsert import (
    AmbiguousUpsertError,
    upsert,
    upsert_by_name,
    upsert_with_outcomes,
)
from tillhouse.streaming.ingest import FileSource, file_format, load_new_files

TABLE_SCHEMA = "id bigint, name string"


@pytest.fixture
def people(spark):
    return lambda *rows: create_dataframe(spark, TABLE_SCHEMA, rows)


@pytest.fixture
def keyed(lakehouse):
    """Return a keyed table that is range-partitioned with ten ids per partition."""
    return lakehouse.keyed_table(
        "silver", "people", ["id"], id_range_partitioning("id", width=10)
    )


def assert_stored(table, expected):
    """Assert that both ``table.read()`` and the catalog table return the expected rows."""
    stored_df = table.read()
    assert_rows(stored_df, expected)
    assert_rows(table.spark.table(table.name).to(stored_df.schema), expected)


def test_missing_table_raises_and_created_table_is_empty(lakehouse):
    table = lakehouse.bronze_table("people")
    with pytest.raises(FileNotFoundError, match="has not been created"):
        table.read()
    table.create(TABLE_SCHEMA)
    table.create("other int")
    assert table.read().columns == ["id", "name"]
    assert_stored(table, [])


def test_replace_evolves_schema_and_preserves_reader_snapshot(spark, lakehouse, people):
    table = lakehouse.gold_table("people")
    table.replace(people((1, "a")))
    snapshot_df = table.read()
    table.replace(
        create_dataframe(spark, "age int, name string, id bigint", [(30, "b", 2)])
    )
    assert_stored(table, [(2, "b", 30)])
    assert_rows(snapshot_df, [(1, "a")])


def test_append_evolves_schema_and_skips_replayed_batch(spark, lakehouse, people):
    table = lakehouse.bronze_table("people")
    table.append(people((1, "a")), {"feed": 1})
    new_column_df = create_dataframe(spark, "`new.field` int, id bigint", [(5, 2)])
    table.append(new_column_df, {"feed": 2})
    table.append(new_column_df, {"feed": 2})
    assert_stored(table, [(1, "a", None), (2, None, 5)])


def test_upsert_updates_inserts_and_keeps_unmatched_rows(keyed, people):
    upsert(
        keyed,
        people((1, "old"), (2, "same"), (15, "far"), (25, "farther"), (None, "x")),
    )
    outcomes_df = upsert_with_outcomes(
        keyed, people((1, None), (3, "new"), (None, "x"))
    )
    unchanged_rows = [(2, "same"), (15, "far"), (25, "farther"), (None, "x")]
    changed_rows = [
        (1, None, "updated"),
        (3, "new", "inserted"),
        (None, "x", "inserted"),
    ]
    assert_rows(
        outcomes_df, [*changed_rows, *((*row, "kept") for row in unchanged_rows)]
    )
    assert_stored(keyed, [*unchanged_rows, *(row[:2] for row in changed_rows)])


def test_upsert_rewrites_only_affected_partitions(keyed, people):
    upsert(keyed, people((1, "a"), (15, "b"), (25, "c")))
    for _ in range(2):
        upsert(keyed, people((15, "B"), (35, "d")))
    version_by_partition = {
        int(name[-1]): int(name[:6]) for name in keyed.marker().folders
    }
    assert version_by_partition == {0: 1, 1: 3, 2: 1, 3: 3}
    assert_stored(keyed, [(1, "a"), (15, "B"), (25, "c"), (35, "d")])
    unused_folders = [folder.split("/")[-2:] for folder in keyed.unused_folders()]
    assert unused_folders == [
        ["000002", f"{keyed.partitioning.column}={value}"] for value in (1, 3)
    ]


def test_single_payment_upsert_has_bounded_write_amplification(spark, lakehouse):
    table = lakehouse.silver_table("payments")
    payments_df = Archive(spark, get_archive_dir("sf0.1")).bronze("payments")
    SILVER_RULES["payments"].upsert(table, payments_df)
    initial_bytes = storage.get_size_bytes(spark, table.location)
    row_count = table.read().count()
    single_payment_df = (
        payments_df.filter("payment_id IS NOT NULL")
        .orderBy("payment_id")
        .offset(40_000)
        .limit(1)
    )
    for max_size_ratio in (1.15, 1.3, 1.3):
        SILVER_RULES["payments"].upsert(table, single_payment_df)
        assert (
            storage.get_size_bytes(spark, table.location)
            < max_size_ratio * initial_bytes
        )
    assert table.read().count() == row_count


def test_string_keys_are_distributed_across_partitions(spark, lakehouse):
    table = lakehouse.keyed_table("silver", "products", ["sku"])
    upsert(table, spark.range(200).selectExpr("concat('sku-', id) AS sku"))
    assert len(table.marker().folders) > 8


@pytest.mark.parametrize("layout", ["USING parquet", "USING orc PARTITIONED BY (name)"])
def test_upsert_by_name_supports_plain_catalog_tables(spark, lakehouse, people, layout):
    lakehouse.create_schemas()
    table_name = lakehouse.table_name("silver", "theirs")
    spark.sql(f"CREATE TABLE {table_name} ({TABLE_SCHEMA}) {layout}")
    people((1, "a"), (1, "b"), (2, "c/d"), (None, None)).write.insertInto(table_name)
    with pytest.raises(AmbiguousUpsertError):
        upsert_by_name(table_name, people((2, "x"), (2, "y")), ["id"])
    upsert_by_name(
        table_name, people((1, "e"), (None, None)).select("name", "id"), ["id"]
    )
    upsert_by_name(table_name, people((3, "f"), (3, "g")), ["id"], newest_by=["name"])
    assert_rows(
        spark.table(table_name),
        [(1, "e"), (1, "e"), (2, "c/d"), (3, "g"), *[(None, None)] * 2],
    )


def test_append_avoids_directory_listing_and_hides_uncommitted_rows(
    lakehouse, people, monkeypatch
):
    table = lakehouse.bronze_table("people")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "write_text", lambda *_: 1 / 0)
        table.append(people((0, "written but not marked")))
    monkeypatch.delattr(storage, "names_in")
    for row_id in range(1, 5):
        assert_rows(table.append(people((row_id, "a"))), [(row_id, "a")])
    assert_stored(table, [(row_id, "a") for row_id in range(1, 5)])
    assert_rows(table.read_after(4, table.marker()), [(4, "a")])


def test_ambiguous_upsert_raises_unless_ordering_column_is_given(keyed, people):
    upsert(keyed, people((1, "a")))
    batch_df = people((1, "b"), (1, "c"), (2, "new"), (2, "twice"))
    with pytest.raises(AmbiguousUpsertError) as exc_info:
        upsert(keyed, batch_df)
    assert_rows(exc_info.value.conflicts, [(1, 2, 2)])
    assert_rows(keyed.read(), [(1, "a")])
    upsert(keyed, batch_df, newest_by=["name"])
    assert_rows(keyed.read(), [(1, "c"), (2, "twice")])


def test_keyed_table_requires_at_least_one_key(lakehouse):
    with pytest.raises(ValueError, match="at least one key"):
        lakehouse.keyed_table("silver", "people", [])


def test_failed_merge_leaves_table_unchanged_and_retry_is_idempotent(keyed, people):
    upsert(keyed, people((1, "a")))
    batch_df = people((None, "b"))
    with pytest.raises(Exception, match="lost executor"):
        keyed.merge(
            batch_df,
            lambda target_df, source_df: with_task_failure(target_df.union(source_df)),
            {"feed": 1},
        )
    assert keyed.progress("feed") == 0
    assert_stored(keyed, [(1, "a")])
    for _ in range(2):
        upsert(keyed, batch_df, progress={"feed": 1})
    assert_stored(keyed, [(1, "a"), (None, "b")])


def test_changing_table_partitioning_raises(lakehouse, keyed, people):
    upsert(keyed, people((1, "a")))
    with pytest.raises(ValueError, match="another partitioning"):
        upsert(lakehouse.keyed_table("silver", "people", ["id"]), people((2, "b")))


def test_attach_restores_catalog_entry_from_storage(spark, keyed, people):
    upsert(keyed, people((1, "a"), (15, "b")))
    keyed.merge(people((1, "gone")), lambda target_df, _: target_df.limit(0))
    assert_stored(keyed, [(15, "b")])
    spark.sql(f"DROP TABLE {keyed.name}")
    keyed.attach()
    assert_stored(keyed, [(15, "b")])


def test_create_rejects_name_registered_at_another_location(spark, lakehouse, people):
    table = lakehouse.gold_table("people")
    table.replace(people((1, "a")))
    with pytest.raises(ValueError, match="is not the table at"):
        SnapshotTable(spark, table.name, f"{lakehouse.root}/elsewhere").create(
            TABLE_SCHEMA
        )


def test_export_overwrites_previous_export_only_on_success(
    spark, lakehouse, tmp_path, people
):
    export_dir = str(tmp_path)
    rows = [(1, ' a, "b"\n\\'), (2, "é"), (None, None)]
    write_landing_file(tmp_path, "_notes", "somebody else's file")
    export_csv(people(*((n, "earlier") for n in range(9))).repartition(3), export_dir)
    export_csv(people(*rows).repartition(3), export_dir, single_file=True)
    with pytest.raises(Exception, match="lost executor"):
        export_csv(with_task_failure(spark.range(1, numPartitions=1)), export_dir)
    assert (
        sum(path.read_text() != "id,name\n" for path in Path(export_dir).glob("*.csv"))
        == 1
    )
    assert (tmp_path / "_notes").exists()
    assert_rows(read_export(spark, export_dir, TABLE_SCHEMA), rows)
    assert (
        spark.read.csv(export_dir, header=True, multiLine=True, escape='"').count() == 3
    )
    table = lakehouse.bronze_table("people")
    source = FileSource(export_dir, file_format("csv", {}, TABLE_SCHEMA))
    load_new_files(source, table, lakehouse.checkpoint("people"))
    assert_rows(table.read().select("id", "name"), rows)
