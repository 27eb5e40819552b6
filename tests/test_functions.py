from calendar import monthrange
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetledger.functions import dates, install_time
from fleetledger.functions.text import percentage, strip
from fleetledger.functions.versions import build_sort_key, version_sort_key
from tests.support import create_df, collect_sorted_rows, settings


def evaluate(spark, function, texts):
    """Apply the column ``function`` to each input string and return a dict of input to result."""
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_sorted_rows(df, "text", function(F.col("text"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_install_times_convert_to_utc(spark, ansi):
    expected = {
        "10/26/17 12:10:44 PM CEST": datetime(2017, 10, 26, 10, 10, 44),
        "10/26/17 12:10:44 AM utc": datetime(2017, 10, 26, 0, 10, 44),
        "1/2/69 1:2:3 pm CET": datetime(1969, 1, 2, 12, 2, 3),
        "01/01/69 12:00:00 AM CEST": datetime(1968, 12, 31, 22),
        "12/31/68 11:00:00 PM EST": datetime(2069, 1, 1, 4),
        "07/01/20  01:10:00  PM EST": datetime(2020, 7, 1, 18, 10),
        "02/29/00 01:00:00 AM GMT": datetime(2000, 2, 29, 1),
        "02/29/01 01:00:00 AM GMT": None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, install_time.utc_time, expected) == expected


def test_install_times_round_trip_across_two_digit_year_range(spark):
    timestamps = [
        datetime(1969, 1, 1) + timedelta(seconds=step * 631_139) for step in range(5000)
    ]
    expected = {f"{ts:%m/%d/%y %I:%M:%S %p} EDT": ts for ts in timestamps}
    assert evaluate(spark, install_time.local_time, expected) == expected
    assert evaluate(spark, install_time.utc_time, expected) == {
        text: ts + timedelta(hours=4) for text, ts in expected.items()
    }


def test_date_validation_is_consistent_for_padded_and_unpadded_install_times(spark):
    expected = {}
    for year, month, day in product(
        (1969, 1972, 2000, 2025, 2068), range(14), range(33)
    ):
        is_valid = 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        for text in (
            f"{month:02}/{day:02}/{year % 100:02} 12:05:09 PM",
            f"{month}/{day}/{year % 100:02} 12:5:9 pm",
        ):
            expected[f"{text} UTC"] = (
                datetime(year, month, day, 12, 5, 9) if is_valid else None
            )
    assert evaluate(spark, install_time.utc_time, expected) == expected
    statuses = {text: "ok" if ts else "invalid" for text, ts in expected.items()}
    assert evaluate(spark, install_time.local_time_status, expected) == statuses


def test_reject_reason_returns_first_matching_reason(spark):
    expected = {
        None: "empty",
        "": "empty",
        "1700000000": "no_zone",
        "01/01/20 01:10:00 PM": "unknown_zone",
        "01/01/20 01:10:00 PM UTC ": "unknown_zone",
        "nonsense XYZ": "unknown_zone",
        "01/01/20 00:10:00 PM UTC": "bad_datetime",
        "01/01/20 01:10:60 PM UTC": "bad_datetime",
        "01/01/2020 01:10:00 PM UTC": "bad_datetime",
        "01/01/20 01:10:00 PM  UTC": "bad_datetime",
        "01/01/20 01:10:00 PM UTC": None,
    }
    assert evaluate(spark, install_time.reject_reason, expected) == expected


def test_utc_time_accepts_custom_timezone_offsets(spark):
    text = "01/01/20 01:00:00 PM eet"
    converted = evaluate(
        spark, lambda column: install_time.utc_time(column, {"EET": 2}), [text]
    )
    assert converted == {text: datetime(2020, 1, 1, 11)}


def test_strict_local_time_fails_only_on_invalid_text(spark):
    def parse_strict(text):
        return install_time.local_time(text, strict=True)

    expected = {
        "": None,
        None: None,
        "01/01/20 01:00:00 PM XYZ": datetime(2020, 1, 1, 13),
    }
    assert evaluate(spark, parse_strict, expected) == expected
    with pytest.raises(PySparkException, match="invalid install time: yesterday"):
        evaluate(spark, parse_strict, ["yesterday"])


def test_versions_sort_by_segment(spark):
    ascending = [
        "",
        "~",
        "B",
        "a",
        "0",
        "3.0",
        "3_0",
        "3.0.B",
        "3.0a",
        "3.0.09",
        "3.0.9",
        "3.0.10",
        "9" * 30,
        "1" + "0" * 30,
    ]
    df = create_df(
        spark, "version string", [(version,) for version in sorted(ascending)]
    )
    assert [
        row.version for row in df.orderBy(version_sort_key(F.col("version"))).collect()
    ] == ascending


def test_release_breaks_ties_between_equal_versions(spark):
    ascending = [("1.9", "2"), ("1.9", "10"), ("1.10", "1")]
    df = create_df(spark, "version string, release string", sorted(ascending))
    assert (
        df.orderBy(build_sort_key(F.col("version"), F.col("release"))).collect()
        == ascending
    )


def test_leading_date_parses_first_ten_characters_and_ignores_timezone(spark):
    expected = {
        "2025-12-31T23:59:59-08:00": date(2025, 12, 31),
        "2024-02-29 or so": date(2024, 2, 29),
        "2025-02-29T00:00:00Z": None,
        "2025-1-5": None,
        "": None,
    }
    assert evaluate(spark, dates.leading_date, expected) == expected
    assert evaluate(spark, dates.month_of, ["2025-12-31", None]) == {
        "2025-12-31": "2025-12",
        None: "(no date)",
    }


def test_instant_requires_timezone(spark):
    expected = {
        "2025-03-04T09:15:02.5+02:00": datetime(2025, 3, 4, 7, 15, 2, 500000),
        "2025-03-04T09:15:02": None,
    }
    assert evaluate(spark, dates.instant, expected) == expected


def test_percentage_matches_python_rounding(spark):
    pairs = [
        (part, total)
        for total in (3, 32, 800, 4000, 20000, 200000)
        for part in range(300)
    ]
    df = create_df(
        spark,
        "part bigint, total bigint",
        [*pairs, (1, 0), (1, None), (None, 0), (None, 5)],
    )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            df, "*", percentage(F.col("part"), F.col("total"))
        )
    }
    expected = {(part, total): round(part / total * 100, 2) for part, total in pairs}
    assert actual == expected | {(1, 0): 0, (1, None): 0, (None, 0): 0, (None, 5): None}


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t a b \n": "a b", " ": "", "a": "a"}
    assert evaluate(spark, strip, expected) == expected
