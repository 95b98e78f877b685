from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from orderloom.functions.dates import first_day_of_last_years, months_overlapping
from orderloom.functions.money import ratio
from orderloom.functions.text_forms import parse_json_object, parse_text
from orderloom.model.tables import DAY, RATING, STORED_MONEY, TIME


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_ratio_rounds_half_up_without_double_rounding(spark):
    cases = [
        ("100.00", "20001"),
        ("15.03", "2"),
        ("-15.03", "2"),
        ("15.03", "-2"),
        ("-0.01", "-2"),
        ("0", "-3"),
    ]
    cases = [
        (Decimal(dividend), Decimal(divisor))
        for dividend, divisor in [*cases, ("9999999999999999.99", "7")]
    ]
    df = spark.createDataFrame(
        [*cases, (Decimal(1), Decimal(0))], "top decimal(18,2), bottom decimal(18,2)"
    )
    expected = [
        (dividend / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for dividend, divisor in cases
    ]
    assert [row[0] for row in df.select(ratio("top", "bottom")).collect()] == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            STORED_MONEY,
            {
                "007": Decimal(7),
                "-0.005": Decimal("-0.01"),
                "9999999999.994": Decimal("9999999999.99"),
            },
            [
                "9999999999.995",
                "1e2",
                "+1",
                "1.",
                ".5",
                " 1",
                "1\n",
                "1,000",
                "١٢",
                "",
                "9" * 60,
            ],
        ),
        (
            IntegerType(),
            {"2.5": 3, "-2.5": -3, "2147483647.4": 2**31 - 1},
            ["2147483647.5"],
        ),
        (RATING, {"9.94": Decimal("9.9")}, ["9.95"]),
        (BooleanType(), {"TRUE": True, "fAlSe": False}, ["t", "1", "yes", " true"]),
        (
            DAY,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025", "0000-01-01"],
        ),
        (
            TIME,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:00Z",
            ],
        ),
    ],
)
def test_parse_text_requires_exact_format(spark, data_type, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable)}
    assert (
        apply_to_texts(spark, lambda column: parse_text(column, data_type), expected)
        == expected
    )


def test_parse_json_object_requires_single_complete_object(spark):
    # The invalid payloads are synthetic test data.
    invalid = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"}]',
        '{},{"a":"1"}',
        "{'a':'1'}",
        '[{"a":"1"}]',
        "null",
        "",
        None,
    ]
    expected = {
        "{}": {},
        ' {"a": null, "b": "é"}\n': {"a": None, "b": "é"},
        **dict.fromkeys(invalid),
    }
    assert apply_to_texts(spark, parse_json_object, expected) == expected


def test_months_overlapping_date_range():
    assert months_overlapping(date(2024, 12, 31), date(2025, 2, 1)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    assert months_overlapping(date(2025, 1, 5), datetime(2025, 2, 1, 0, 0, 1))[
        -1
    ] == date(2025, 2, 1)
    assert months_overlapping(date(2025, 1, 5), date(2025, 1, 5)) == []
    assert months_overlapping(date(9999, 12, 1), date.max) == [date(9999, 12, 1)]


def test_first_day_of_last_years_handles_leap_day_boundary():
    assert first_day_of_last_years(date(2024, 12, 31), 5) == date(2020, 1, 1)
    assert first_day_of_last_years(date(2024, 2, 28), 1) == date(2023, 3, 1)
