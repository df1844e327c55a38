import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import geo, masking, numeric, text, times
from payrisk.functions.times import DayRange
from payrisk.sources.tables import create_local_df
from tests.support import collect_records, settings, parse_utc


@pytest.fixture
def values_of(spark):
    def evaluate(*columns: Column) -> list:
        (row,) = collect_records(
            spark.range(1).select(
                *[column.alias(f"c{n}") for n, column in enumerate(columns)]
            )
        )
        return list(row.values())

    return evaluate


def test_percentages_round_half_up(values_of):
    actual = values_of(
        *[
            numeric.percentage(F.lit(part), F.lit(total))
            for part, total in [(1, 32), (2, 3), (5, 5), (0, 0)]
        ]
    )
    assert actual == [Decimal("3.13"), Decimal("66.67"), Decimal(100), None]


def test_money_mean_avoids_double_rounding(spark):
    rng = Random(1)
    cases = [
        (Decimal(rng.randint(-(10**14), 10**14)) / 100, rng.randint(1, 10**n))
        for n in range(13)
    ]
    cases += [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("4999999999.99"), 10**12),
    ]
    totals_df = create_local_df(spark, cases, "total decimal(38,2), n bigint")
    means_df = totals_df.withColumn("mean", numeric.money_mean("total", "n"))
    with localcontext(prec=60):
        for row in collect_records(means_df):
            assert row["mean"] == (row["total"] / row["n"]).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )


def test_non_finite_values_become_null(values_of):
    actual = values_of(
        *[
            numeric.finite_or_null(F.lit(value))
            for value in (1.5, math.nan, math.inf, -math.inf, None)
        ]
    )
    assert actual == [1.5, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize(
    "moment",
    ["2024-03-10 02:30:59.999999", "1969-12-31 23:59:59.5", "2024-02-29 00:00"],
)
def test_date_parts_ignore_session_time_zone(spark, values_of, zone, moment):
    ts = parse_utc(moment)
    extractors = (
        times.utc_date,
        times.utc_hour,
        times.utc_month,
        times.utc_digits,
        times.whole_seconds,
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = values_of(
            *[extract(times.timestamp_literal(ts)) for extract in extractors]
        )
    assert actual == [
        ts.date(),
        ts.hour,
        f"{ts:%Y-%m}",
        f"{ts:%Y%m%d%H%M%S}",
        ts.replace(microsecond=0),
    ]


def test_day_ranges(values_of):
    february = DayRange.month_of(date(2024, 2, 10))
    timestamps = [
        "2024-01-31 23:59:59.999999",
        "2024-02-01 00:00",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00",
    ]
    assert values_of(
        *[february.covers(times.timestamp_literal(parse_utc(ts))) for ts in timestamps]
    ) == [False, True, True, False]
    assert DayRange.of(date(2024, 1, 2), None) == DayRange(
        date(2024, 1, 2), date(2024, 1, 2)
    )
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(date(2024, 1, 2), date(2024, 1, 1))


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            text.read_integer,
            {
                "+5": 5,
                "-007": -7,
                "5.0": None,
                "5\n": None,
                "": None,
                str(2**63): None,
                "٣": None,
            },
        ),
        (
            text.read_double,
            {
                "1e2": 100.0,
                ".5": 0.5,
                "5.": 5.0,
                "1,5": None,
                "NaN": None,
                "1d": None,
                "1e999": None,
            },
        ),
        (
            text.read_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-9": None,
                "2024-02-09 ": None,
            },
        ),
    ],
)
def test_text_parsers_are_strict(values_of, read, cases):
    assert values_of(*[read(F.lit(raw_value)) for raw_value in cases]) == list(
        cases.values()
    )


def test_distances(values_of):
    def build_distance_expr(distance_fn, *coords):
        return distance_fn(*[F.lit(value).cast("double") for value in coords])

    actual = values_of(
        build_distance_expr(geo.haversine_km, 40, -90, 40, -90),
        build_distance_expr(geo.haversine_km, 0, 0, 0, 1),
        build_distance_expr(geo.haversine_km, 8, 0, -8, 180),
        build_distance_expr(geo.planar_km, 60, 0, 60, 2),
        build_distance_expr(geo.haversine_km, math.nan, 0, 0, 0),
        build_distance_expr(geo.planar_km, 0, math.inf, 0, 0),
    )
    assert actual[:4] == pytest.approx([0, 111.195, math.pi * 6371, 111.12], abs=1e-3)
    assert actual[4:] == [None, None]


def test_masking_keeps_last_four_characters(values_of):
    masked = values_of(
        *[
            masking.mask_all_but_last(F.lit(number))
            for number in (12, 1234, -12345, None)
        ]
    )
    assert masked == ["12", "1234", "**2345", None]
