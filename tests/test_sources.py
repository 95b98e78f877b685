from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderloom.errors import ConcurrentModificationError, NoSharedFolderError
from orderloom.model.tables import BRAND
from orderloom.session import RUNTIME_DEFAULTS, apply_defaults
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.jdbc import JdbcDatabase
from orderloom.sources.scratch import get_checkpoint_folder, staged
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import collect_sorted_strings, text


def test_transaction_publishes_all_tables_atomically(spark, target):
    with Warehouse(spark, target).change() as txn:
        txn.replace("first", spark.range(2))
        txn.append("second", txn["first"])
        txn.notes["step"] = 1
        assert list(Warehouse(spark, target)) == []
    reopened = open_tables(spark, target)
    assert collect_sorted_strings(reopened["second"]) == ["0", "1"]
    assert reopened.notes == {"step": 1}


def test_failed_write_publishes_no_partial_data(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(1))
    failing_df = spark.range(100).withColumn(
        "id", F.when(F.col("id") < 99, 7).otherwise(F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"), warehouse.change() as txn:
        txn.append("numbers", spark.range(5))
        txn.append("numbers", failing_df)
    assert (
        text(warehouse["numbers"]) == text(Warehouse(spark, target)["numbers"]) == ["0"]
    )


def test_replace_partitions_can_empty_a_partition_and_preserves_others(spark, target):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    df = spark.createDataFrame(
        [(january, 1), (february, 2), (None, 3)], "month date, id int"
    )
    warehouse = Warehouse(spark, target)
    with warehouse.change() as txn:
        previous_version_df = txn.replace("rows", df, "month")
    with warehouse.change() as txn:
        txn.replace_partitions(
            "rows", [february, None], df.where("id = 3").withColumn("id", F.lit(4))
        )
    assert collect_sorted_strings(warehouse["rows"]) == ["2025-01-01 1", "None 4"]
    assert previous_version_df.count() == 3


def test_concurrent_writer_is_rejected(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    with first_writer.change() as txn:
        txn.notes["writer"] = "first"
    with pytest.raises(ConcurrentModificationError), second_writer.change() as txn:
        txn.notes["writer"] = "second"
    assert Warehouse(spark, target).notes == {"writer": "first"}


def test_staged_tables_use_checkpoint_folder_and_are_cleaned_up(spark):
    checkpoint_folder = Path(urlparse(get_checkpoint_folder(spark)).path)
    with staged(spark, spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(checkpoint_folder)
    assert not file.exists() and checkpoint_folder.exists()


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(NoSharedFolderError):
        get_checkpoint_folder(cluster_session)


def test_user_config_overrides_defaults(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    apply_defaults(session)
    assert {name: session.conf.get(name) for name in RUNTIME_DEFAULTS} == {
        **RUNTIME_DEFAULTS,
        key: "false",
    }


HEADER = "brand_id,brand_name,country,created_at"


@pytest.mark.parametrize(
    "lines",
    [
        ["brand_id,country,brand_name,created_at", "1,a,b,2025-01-01 00:00:00"],
        [HEADER, "one,a,b,2025-01-01 00:00:00"],
        [HEADER, "1,a,b,yesterday"],
        [HEADER, "1,a,b"],
        [HEADER, "1,a,b,2025-01-01 00:00:00,extra"],
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, lines):
    (tmp_path / "part.csv").write_text("\n".join(lines) + "\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), BRAND).collect()


def test_read_csv_distinguishes_null_from_empty_string(spark, tmp_path):
    (tmp_path / "part.csv").write_text(f'{HEADER}\n1,"",,2025-01-01 00:00:00.5\n')
    assert text(read_csv(spark, str(tmp_path), BRAND)) == [
        "1  None 2025-01-01 00:00:00.500000"
    ]


def test_jdbc_read_partitions_by_id_range_and_casts_to_declared_types(spark):
    # The tests have no database, so a mock reader returns the ID bounds and then the table rows.
    session = Mock()
    url = "jdbc:example://db.example/shop"
    session.read.jdbc.side_effect = [
        spark.sql("SELECT 5, 900"),
        spark.sql("SELECT 'PAID' AS status, 5 AS order_id"),
    ]
    orders_df = JdbcDatabase(session, url, connections=4)["shop_order"]
    assert session.read.jdbc.call_args.args == (url, '"order"', "order_id", 5, 900, 4)
    assert orders_df.dtypes == [("order_id", "bigint"), ("status", "string")]


def test_write_csv_limits_rows_per_file_for_parallel_reads(spark, tmp_path):
    write_csv(spark.range(25, numPartitions=1), str(tmp_path / "csv"), rows_per_file=10)
    assert len(list(tmp_path.glob("csv/*.csv"))) == 3


def test_open_tables_does_not_modify_session_config(spark, corner_export):
    session = spark.newSession()
    original_conf = session.conf.getAll
    open_tables(session, corner_export)["brand"].count()
    assert session.conf.getAll == original_conf


def test_jdbc_append_uses_declared_table_name_and_columns(spark):
    # The tests have no database, so a mock DataFrame records the calls.
    mock_df = Mock()
    url = "jdbc:example://db.example/shop"
    JdbcDatabase(spark, url, connections=4).append("brand", mock_df)
    mock_df.select.assert_called_once_with(BRAND.columns)
    mock_option = mock_df.select.return_value.write.option
    mock_option.assert_called_once_with("numPartitions", 4)
    jdbc_call = mock_option.return_value.jdbc.call_args
    assert (jdbc_call.args, jdbc_call.kwargs["mode"]) == ((url, "brand"), "append")
