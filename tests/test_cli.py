from datetime import datetime

import pytest

from orderloom.cli import build_parser, main
from orderloom.streaming.runner import Pace
from tests.support.checks import text

pytestmark = pytest.mark.usefixtures("spark")


def test_report_accepts_parameters_as_cli_options(spark, corner_export, tmp_path):
    output_path = str(tmp_path / "report")
    options = [
        "--source",
        corner_export,
        "--to-date",
        "2025-01-31",
        "--seller-id",
        "2",
        "--parquet",
        output_path,
    ]
    assert main(["monthly_revenue_report", *options]) == 0
    assert text(spark.read.parquet(output_path)) == ["2025-01-01 1 1 5.01"]


def test_sql_command_can_query_tables_and_reports(corner_export, capsys):
    query = "SELECT sum(revenue), (SELECT count(*) FROM order_item) FROM monthly_revenue_report()"
    assert main(["sql", "--source", corner_export, "--query", query]) == 0
    assert "|95.03|10|" in capsys.readouterr().out.replace(" ", "")


def test_validation_failure_prints_error_and_returns_nonzero_exit_code(export, capsys):
    assert main(["input_readiness", "--source", export()]) == 1
    assert "shop_customer has no rows" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job, words, name, value",
    [
        ("load_dimension_tables", ["--no-reset"], "reset", False),
        (
            "snapshot_history",
            ["--capture-times", "2025-03-01 06:00"],
            "capture_times",
            [datetime(2025, 3, 1, 6)],
        ),
        (
            "seed_dimension_tables",
            ["--sizes", '{"product": 9}'],
            "sizes",
            {"product": 9},
        ),
        (
            "stream_daily_revenue",
            ["--pace", '{"every": "1 minute"}'],
            "pace",
            Pace(every="1 minute"),
        ),
    ],
)
def test_options_are_parsed_by_type(job, words, name, value):
    assert (
        getattr(build_parser().parse_args([job, "--source", "somewhere", *words]), name)
        == value
    )
