"""Tests for table writes, batch upserts and catalog resolution."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spanledger.operators.upsert import (
    DuplicateKeyError,
    insert_if_absent,
    compact,
    upsert_top_ranked,
    merge,
    replace_groups,
)
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_BLOCK_DATE, Layout, Partitioning
from spanledger.sources.table import ConcurrentUpdate, Table, save_table
from spanledger.sources.workspace import scratch_folder, get_shared_root, stage
from tests.comparison import run_sql
from tests.rows import make_contract, values, write_rows
from tests.sessions import create_large_scale_session

BY_DAY = Layout(Partitioning("folder", "day"))
INITIAL_ROWS = [("a", 1, "old"), ("b", 2, "old"), ("b", 3, "old"), ("c", None, "old")]


def make_df(session, rows, schema="key string, day int, value string"):
    return session.createDataFrame(rows, schema)


@pytest.fixture
def table(spark, output_dir):
    seeded_table = Table(spark, f"{output_dir}/table", BY_DAY)
    seeded_table.overwrite(make_df(spark, INITIAL_ROWS))
    return seeded_table


def reopen_table(table):
    return Table(table.spark, table.path, table.layout)


def test_replace_can_empty_partitions_and_leaves_others_untouched(spark, table):
    untouched_files = table.read([1]).inputFiles()
    table.replace([2, 3, None], make_df(spark, [("d", 3, "new")]))
    assert values(reopen_table(table).read()) == [("a", 1, "old"), ("d", 3, "new")]
    assert table.read([1]).inputFiles() == untouched_files
    assert table.changed_since(1) == {"2", "3", "__HIVE_DEFAULT_PARTITION__"}
    assert len(table.unused_folders()) == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_df(spark, INITIAL_ROWS).withColumn(
        "value", F.when(F.col("day") == 3, F.raise_error("lost")).otherwise("x")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert values(reopen_table(table).read()) == INITIAL_ROWS


def test_second_concurrent_writer_is_rejected(spark, table):
    concurrent_writer = reopen_table(table)
    table.append(make_df(spark, [("d", 1, "first")]))
    with pytest.raises(ConcurrentUpdate):
        concurrent_writer.append(make_df(spark, [("d", 1, "second")]))
    assert values(reopen_table(table).read()) == [*INITIAL_ROWS, ("d", 1, "first")]


def test_schema_evolution_appends_columns_and_rejects_type_changes(spark, table):
    table.append(make_df(spark, [(7, 1, "d")], "fee bigint, day int, key string"))
    assert reopen_table(table).read().columns == ["key", "day", "value", "fee"]
    assert values(reopen_table(table).read()) == [
        *((*row, None) for row in INITIAL_ROWS),
        ("d", 1, None, 7),
    ]
    with pytest.raises(TypeError, match="value"):
        table.append(make_df(spark, [("e", 1, 5)], "key string, day int, value int"))


def test_table_version_is_readable_from_spark_sql(spark, table):
    assert (
        values(spark.sql(f"SELECT key, day, value FROM {table.relation()}"))
        == INITIAL_ROWS
    )
    table.overwrite(make_df(spark, []))
    assert values(spark.sql(f"SELECT key, day, value FROM {table.relation()}")) == []


def test_files_have_timestamp_statistics_and_bloom_filters(
    spark, output_dir, empty_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    df = session.range(5000).selectExpr(
        "timestamp_seconds(id) AS block_timestamp", "sha1(string(id)) AS tx_hash"
    )
    save_table(df, output_dir, "indexed", Layout(BY_BLOCK_DATE, indexed=("tx_hash",)))
    (file,) = Path(output_dir).glob("indexed/data/*/block_date=1970-01-01/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    probe = run_sql(empty_dir, f"FROM parquet_bloom_probe('{file}', 'tx_hash', '8')")
    assert probe["bloom_filter_excludes"].to_pylist() == [True]
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_replace_groups_replaces_rows_across_partitions(spark, table):
    for _ in range(2):
        replace_groups(
            table, make_df(spark, [("b", 4, "new"), ("c", 1, "new")]), ["key"]
        )
        assert values(table.read()) == [
            ("a", 1, "old"),
            ("b", 4, "new"),
            ("c", 1, "new"),
        ]


def test_empty_batch_is_noop(spark, table):
    original_folders = table.folders
    replace_groups(table, make_df(spark, []), ["key"])
    merge(table, make_df(spark, []), ["key"], range_column="day")
    assert table.folders == original_folders


def test_merge_updates_all_matches_and_inserts_unmatched_rows(spark, table):
    merge(
        table,
        make_df(spark, [("b", 5, None), ("d", 1, "new"), (None, 1, "new")]),
        ["key"],
        action_column="action",
    )
    assert values(table.read()) == [
        (None, 1, "new", "inserted"),
        ("a", 1, "old", None),
        ("b", 5, None, "updated"),
        ("b", 5, None, "updated"),
        ("c", None, "old", None),
        ("d", 1, "new", "inserted"),
    ]


def test_merge_applies_extra_conditions_and_preserves_columns_missing_from_batch(
    spark, table
):
    batch_df = make_df(spark, [("a", 0), ("b", 3)], "key string, day int")
    merge(table, batch_df, ["key"], conditions=[F.expr("batch.day > target.day")])
    assert values(table.read()) == [
        ("a", 0, None),
        ("a", 1, "old"),
        ("b", 3, "old"),
        ("b", 3, "old"),
        INITIAL_ROWS[-1],
    ]


def test_range_merge_does_not_match_or_rewrite_outside_range(spark, table):
    out_of_range_files = set(table.read([1, 3, None]).inputFiles())
    merge(
        table,
        make_df(spark, [("a", 2, "new"), ("b", 2, "new")]),
        ["key"],
        range_column="day",
    )
    assert values(table.read()) == [
        ("a", 1, "old"),
        ("a", 2, "new"),
        ("b", 2, "new"),
        ("b", 3, "old"),
        INITIAL_ROWS[-1],
    ]
    assert out_of_range_files <= set(table.read().inputFiles())


def test_merge_on_partition_column_inserts_new_keys(spark, table):
    merge(table, make_df(spark, [("x", 1, "new"), ("y", 9, "new")]), ["day"])
    assert values(table.read()) == [*INITIAL_ROWS[1:], ("x", 1, "new"), ("y", 9, "new")]


def test_merge_rejects_duplicate_keys_in_batch(spark, table):
    with pytest.raises(DuplicateKeyError, match="'a'"):
        merge(table, make_df(spark, [("a", 1, "x"), ("a", 2, "y")]), ["key"])
    assert reopen_table(table).version == 1


def test_merge_updates_all_rows_for_hot_key(spark_at_scale, output_dir):
    table = Table(spark_at_scale, output_dir, BY_DAY)
    table.overwrite(
        make_df(
            spark_at_scale,
            [*INITIAL_ROWS, *(("hot", n % 2, str(n)) for n in range(100))],
        )
    )
    merge(table, make_df(spark_at_scale, [("hot", 9, "new")]), ["key"])
    assert values(table.read()) == INITIAL_ROWS + [("hot", 9, "new")] * 100


@pytest.mark.parametrize(
    "threshold", ["10m", "2k", "-1"], ids=["all small", "small batch", "all large"]
)
def test_upsert_keeps_top_ranked_row_regardless_of_arrival_order(
    spark, output_dir, threshold
):
    session = create_large_scale_session(spark, threshold)
    table = Table(session, output_dir, BY_DAY)
    filler_rows = [(f"other {n:03d}", 2, str(n**9)) for n in range(500)]
    for batch in (
        [("a", 2, "x"), ("b", 2, "x"), *filler_rows],
        [("a", 3, "y"), ("b", 1, "y")],
    ):
        upsert_top_ranked(
            table, make_df(session, batch).coalesce(1), ["key"], [F.desc("day")]
        )
    assert values(table.read()) == [("a", 3, "y"), ("b", 2, "x"), *filler_rows]


def test_compaction_consolidates_appends_without_changing_rows(spark, table):
    for _ in range(2):
        insert_if_absent(
            table,
            make_df(spark, [("a", 1, "old"), ("d", 1, "new"), ("d", 1, "new")]),
            ["key", "day"],
        )
    assert len(table.folders["1"]) == 2
    compact(table)
    assert len(table.folders["1"]) == 1
    assert values(table.read()) == [*INITIAL_ROWS, ("d", 1, "new")]


def test_catalog_prefers_environment_then_saved_table_then_raw_source(
    spark, sources_with
):
    root = sources_with(token_contracts=[make_contract(token_symbol="delivered")])
    write_rows(
        Path(root, "dev", "token_contracts.parquet"),
        "token_contracts",
        [make_contract(token_symbol="trial")],
    )

    def read_symbol(environment):
        return (
            Sources(spark, root, environment)
            .read("token_contracts")
            .first()
            .token_symbol
        )

    assert (read_symbol(None), read_symbol("dev"), read_symbol("other")) == (
        "delivered",
        "trial",
        "delivered",
    )
    save_table(
        make_df(spark, [("written",)], "token_symbol string"),
        root,
        "token_contracts",
        Layout(),
    )
    assert (read_symbol(None), read_symbol("dev")) == ("written", "trial")
    with pytest.raises(FileNotFoundError, match="no table prices_hourly"):
        Sources(spark, f"{root}/dev").read("prices_hourly")


def test_scratch_folder_cleans_up_only_its_own_staged_data(spark):
    with scratch_folder(spark) as outer_dir:
        outer_df = stage(spark.range(3))
        with scratch_folder(spark) as inner_dir:
            assert inner_dir in stage(spark.range(3)).inputFiles()[0]
        assert not Path(inner_dir).exists()
        assert outer_df.count() == 3
    assert Path(outer_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(outer_dir).exists() and Path(outer_dir).parent.exists()


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_without_checkpoint_dir("yarn"))


def test_local_session_reuses_one_temp_dir():
    local_session = make_session_without_checkpoint_dir("local[2]")
    assert get_shared_root(local_session) == get_shared_root(local_session)
    assert Path(get_shared_root(local_session)).is_dir()
