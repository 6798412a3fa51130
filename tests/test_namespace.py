from pathlib import Path
from types import SimpleNamespace

import pytest

from courtcast.session import run_in_parallel, get_shared_folder
from courtcast.sources.namespace import Namespace
from courtcast.sources.tables import records_to_dataframe
from tests.compare import assert_rows
from tests.stops import fail_before_commit


@pytest.fixture
def rows(spark):
    schema = {"value": "STRING", "key": "INT"}
    return lambda *records: records_to_dataframe(
        spark, (dict(zip(schema, record)) for record in records), schema
    )


def test_uncommitted_table_is_not_visible(namespace, rows):
    with fail_before_commit("t"):
        namespace.replace("t", rows(("half", 1)))
    assert not namespace.exists("t") and namespace.tables() == []
    with pytest.raises(LookupError):
        namespace.read("t")
    assert_rows(namespace.store("t", rows(("whole", 1))), [("whole", 1)])


def test_failed_merge_leaves_table_unchanged(namespace, rows):
    namespace.replace("t", rows(("old", 1)))
    with fail_before_commit("t"):
        namespace.merge("t", rows(("new", 1)), ["key"])
    assert_rows(namespace.read("t"), [("old", 1)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_can_be_overwritten_by_query_that_reads_it(
    spark, tmp_path, rows, file_format
):
    namespace = Namespace(spark, str(tmp_path), file_format)
    original_df = namespace.store("t", rows(("a", 1)))
    assert_rows(namespace.store("t", original_df.selectExpr("key + 1 AS next")), [(2,)])
    assert_rows(original_df, [("a", 1)])


def test_build_reuses_a_table_unless_forced(namespace, rows):
    assert namespace.build("t", lambda: rows(("first", 1)))
    assert not namespace.build("t", lambda: pytest.fail("the table was planned again"))
    assert namespace.build("t", lambda: rows(("forced", 1)), force=True)
    assert_rows(namespace.read("t"), [("forced", 1)])


def test_build_reruns_when_source_table_changes(namespace, rows):
    def build_copy():
        return namespace.build("copy", lambda: namespace.read("t"), made_from="t")

    namespace.replace("t", rows(("old", 1)))
    assert build_copy() and not build_copy()
    namespace.merge("t", rows(("new", 1)), ["key"])
    assert build_copy()
    assert_rows(namespace.read("copy"), [("new", 1)])


@pytest.mark.parametrize("partition_by", [None, "key DIV 2"])
def test_merge_upserts_and_deletes_all_rows_per_key(namespace, rows, partition_by):
    initial_df = rows(("a", 1), ("b", 1), ("c", 2), ("d", 3), ("e", 4))
    namespace.merge("t", initial_df, ["key"], partition_by=partition_by)
    namespace.merge(
        "t", rows(("f", 1), ("g", 5)), ["key"], cleared=rows(("", 1), ("", 2), ("", 3))
    )
    assert_rows(namespace.read("t"), [("f", 1), ("e", 4), ("g", 5)])
    namespace.merge("t", rows(("h", 2), ("h", 2)), ["key"], cleared=rows(("", 5)))
    assert_rows(namespace.read("t"), [("f", 1), ("h", 2), ("h", 2), ("e", 4)])
    namespace.merge("t", rows((None, 1)), ["key"], batch_id=7)
    assert_rows(namespace.read("t"), [(None, 1), ("h", 2), ("h", 2), ("e", 4)])
    assert namespace.has_batch("t", 7) and not namespace.has_batch("t", 8)
    active_dirs = {
        Path(uri.removeprefix("file://")).parent
        for uri in namespace.read("t").inputFiles()
    }
    all_dirs = {file.parent for file in Path(namespace.path("t")).rglob("*.parquet")}
    assert set(map(Path, namespace.superseded("t"))) == all_dirs - active_dirs


def test_append_and_merge_reject_schema_mismatch(namespace, rows):
    namespace.append("t", rows(("a", 1)))
    namespace.append("t", rows(("a", 1)))
    assert_rows(namespace.read("t"), [("a", 1)] * 2)
    with pytest.raises(ValueError, match="has columns"):
        namespace.append("t", rows().drop("value"))
    with pytest.raises(ValueError, match="has columns"):
        namespace.merge("t", rows().drop("value"), ["key"])


def test_input_file_count_stays_bounded_across_batches(namespace, rows):
    for batch_id in range(30):
        namespace.append(
            "log", rows(("row", batch_id % 2)), batch_id, partition_by="key"
        )
        assert len(namespace.read("log").inputFiles()) <= 2
    assert namespace.last_commit("log").version == 30
    assert_rows(namespace.read_near("log", rows(("", 1))), [("row", 1)] * 15)
    assert namespace.read_near("log", rows(("", 5))).isEmpty()


def test_reregistering_replaces_catalog_table_and_preserves_files(
    spark, namespace, rows
):
    original_df = namespace.store("t", rows(("a", 1)))
    namespace.register_table("t", "registered")
    assert_rows(spark.newSession().table("registered.t"), [("a", 1)])
    namespace.replace("t", rows(("b", 1), ("c", 2)).drop("value"), partition_by="key")
    namespace.register_table("t", "registered")
    assert_rows(spark.newSession().table("registered.t"), [(1,), (2,)])
    assert_rows(original_df, [("a", 1)])


def test_scratch_namespace_uses_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Namespace.scratch(spark).root


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: 1 / n, [1, 0])
