import random
import re
from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from siltflow.functions.times import (
    DAY,
    interval_between,
    period_number,
    parse_timestamp,
    shift_timestamp,
    utc_date,
)
from tests.support import utc_time, create_df, session_settings, collect_tuples

VALID_TIMESTAMPS = {
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "  2025-03-09T02:30 ": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30:00.125": datetime(2025, 3, 9, 2, 30, 0, 125_000),
    "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30:00+05:30": datetime(2025, 3, 8, 21),
    "2025-03-09T02:30:00-0100": datetime(2025, 3, 9, 3, 30),
    "2024-02-29": datetime(2024, 2, 29),
    "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2025",
    "2025-03",
    "10:30",
    "09/03/2025",
    "1741400000",
    "2025-02-29",
    "2025-03-09T24:00",
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_parses_iso_strings_as_utc_and_invalid_strings_as_null(spark, zone):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_df(spark, "text string", [(text,) for text in expected])
        assert (
            dict(collect_tuples(df.select("text", parse_timestamp("text")))) == expected
        )


def test_parses_fuzzed_timestamps_only_if_valid_iso(spark):
    base_text = "2025-03-04T05:06:07"
    rng = random.Random(0)
    texts = {
        " 2025-3-04T05:06:07",
        "12025-3-04T05:06:07",
        "          T05:06:07",
        "2025-03-04T5:6:7:08",
    }
    for _ in range(5000):
        chars = list(base_text)
        del chars[rng.randrange(19)]
        chars.insert(rng.randrange(19), rng.choice("019 -+:.TZé"))
        texts.add("".join(chars))

    iso_formats = [
        "0000-00-00T00:00:00",
        "0000-00-00 00:00:00",
        "0000-00-00T00:00+00",
        "0000-00-00T00:00-00",
    ]

    def parse_strict_iso(text):
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(text)
            utc_timestamp = timestamp.replace(tzinfo=None) - (
                timestamp.utcoffset() or timedelta()
            )
            return utc_timestamp if re.sub(r"\d", "0", text) in iso_formats else None

    df = create_df(spark, "text string", [(text,) for text in texts])
    assert dict(collect_tuples(df.select("text", parse_timestamp("text")))) == {
        text: parse_strict_iso(text) for text in texts
    }


def test_utc_date_rolls_over_at_utc_midnight_including_before_epoch(
    spark, away_from_utc
):
    df = create_df(
        spark,
        "time timestamp",
        [(utc_time(microseconds=-1),), (utc_time(),), (datetime(1969, 12, 31, 23),)],
    )
    assert collect_tuples(df.select(utc_date("time"))) == [
        (date(2025, 3, 7),),
        (date(2025, 3, 8),),
        (date(1969, 12, 31),),
    ]


def test_period_numbers_are_consecutive_across_epoch(spark):
    df = create_df(
        spark,
        "time timestamp",
        [(datetime(1970, 1, 1, 12) + days * DAY,) for days in range(-2, 2)],
    )
    periods = [
        period for (period,) in collect_tuples(df.select(period_number("time", DAY)))
    ]
    assert periods == list(range(periods[0], periods[0] + 4))


def test_day_is_24_hours_across_dst_transition(spark, away_from_utc):
    df = create_df(spark, "start timestamp", [(utc_time(20),)])
    end = shift_timestamp(col("start"), DAY)
    assert collect_tuples(df.select(end, interval_between("start", end))) == [
        (utc_time(44), timedelta(hours=24))
    ]
