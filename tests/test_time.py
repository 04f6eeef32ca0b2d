"""Test wall-clock arithmetic and time zone conversion against Python's datetime around DST transitions."""

from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import unix_seconds

from followthrough.functions.timezones import (
    hour_of_day,
    local_to_utc,
    to_local_seconds,
    next_time_of_day,
)
from followthrough.functions.wallclock import (
    HOUR,
    MINUTE,
    elapsed,
    elapsed_rounded,
    next_tick,
    truncate_to_hour,
    tick,
    tick_start,
)
from tests.support import at, make_df

DST_TRANSITIONS = {
    "America/Chicago": ["2025-11-02", "2026-03-08"],
    "Europe/London": ["2025-10-26", "2026-03-29"],
    "Australia/Lord_Howe": ["2025-10-05", "2026-04-05"],
    "UTC": ["1970-01-01"],
}


@pytest.mark.parametrize("zone", DST_TRANSITIONS)
def test_ambiguous_and_nonexistent_times_resolve_to_standard_time(strained_spark, zone):
    local_times = [
        at(day) + step * timedelta(minutes=7.5)
        for day in DST_TRANSITIONS[zone]
        for step in range(-32, 48)
    ]
    utc_col = local_to_utc("moment", zone)
    result_df = make_df(
        strained_spark,
        [(local_time,) for local_time in local_times],
        "moment timestamp_ntz",
    ).select(
        "moment",
        unix_seconds(utc_col),
        hour_of_day(to_local_seconds(utc_col, "America/Los_Angeles")),
    )
    for local_time, seconds, hour in result_df.collect():
        utc_candidates = (
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(
                timezone.utc
            )
            for fold in (0, 1)
        )
        expected = max(utc_candidates)
        assert (seconds, hour) == (
            expected.timestamp(),
            expected.astimezone(ZoneInfo("America/Los_Angeles")).hour,
        )


def test_durations_ignore_dst_and_round_half_away_from_zero(strained_spark):
    start = at("2026-03-08 01:59:45")
    seconds_to_minutes = {
        29.999999: 0,
        30: 1,
        -29.999999: 0,
        -30: -1,
        150: 3,
        -150: -3,
        7200: 120,
    }
    intervals_df = make_df(
        strained_spark,
        [(start, start + timedelta(seconds=offset)) for offset in seconds_to_minutes],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert (
        dict(
            intervals_df.select(
                elapsed("a", "b"), elapsed_rounded("a", "b", MINUTE)
            ).collect()
        )
        == seconds_to_minutes
    )


def test_elapsed_minutes_are_exact_for_far_future_date(spark):
    start = at("2026-01-01")
    far_future = at("9999-12-31")
    intervals_df = make_df(
        spark,
        [(start, far_future), (far_future, start), (start, None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    minutes = (far_future - start) // MINUTE
    assert [
        row[0]
        for row in intervals_df.select(elapsed_rounded("a", "b", MINUTE)).collect()
    ] == [minutes, -minutes, None]


@pytest.mark.parametrize(
    ("moment", "floor", "ceiling", "next_eight"),
    [
        (
            "2026-03-08 02:00",
            "2026-03-08 02:00",
            "2026-03-08 02:00",
            "2026-03-08 08:00",
        ),
        (
            "2026-03-08 02:00:00.000001",
            "2026-03-08 02:00",
            "2026-03-08 03:00",
            "2026-03-08 08:00",
        ),
        (
            "1969-12-31 23:59:59.500",
            "1969-12-31 23:00",
            "1970-01-01 00:00",
            "1970-01-01 08:00",
        ),
    ],
)
def test_calendar_boundaries(strained_spark, moment, floor, ceiling, next_eight):
    result_df = make_df(strained_spark, [(at(moment),)], "t timestamp_ntz").select(
        truncate_to_hour("t"),
        tick_start(next_tick("t", HOUR), HOUR),
        next_time_of_day(tick("t"), 8),
    )
    assert tuple(result_df.first()) == (at(floor), at(ceiling), at(next_eight))
