"""Scalar rules: week parsing, game keys, odds, bands."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from pregame.functions import game_key, implied_probability, parse_round, recent_form_band, spread_band


def test_parse_round_reads_lenient_text(spark):
    df = spark.createDataFrame([("7",), ("07",), ("7.0",), (" 7 ",), ("TBD",), ("",), (None,), ("19",)], "w string")
    got = [r[0] for r in df.select(parse_round("w")).collect()]
    assert got == [7, 7, 7, 7, None, None, None, 19]


@pytest.mark.parametrize("text", ["7.5", "7.0000001", " 7.00000000000000000001 "])
def test_parse_round_fails_on_fraction(spark, text):
    df = spark.createDataFrame([(text,)], "w string")
    with pytest.raises(Exception, match="not a whole number"):
        df.select(parse_round("w")).collect()


def test_game_key_pads_but_never_cuts(spark):
    df = spark.createDataFrame([(2021, 1, "B", "A"), (2021, 100, "x-y", "Z ")], "s int, w int, a string, h string")
    got = [r[0] for r in df.select(game_key("s", "w", "a", "h")).collect()]
    assert got == ["2021_W01_B_at_A", "2021_W100_x-y_at_Z "]


def test_implied_probability(spark):
    df = spark.createDataFrame([(-450,), (350,), (100,), (0,), (None,), (-110,)], "x int")
    got = [r[0] for r in df.select(implied_probability("x")).collect()]
    assert got[0] == pytest.approx(0.818182, abs=1e-6)
    assert got[1] == pytest.approx(0.222222, abs=1e-6)
    assert got[2] == 0.5
    assert got[3] is None and got[4] is None
    assert got[5] == pytest.approx(110 / 210)


def test_spread_band_edges_close_away_from_zero(spark):
    values = [7.0, 6.5, 3.0, 2.5, 0.0, -2.5, -3.0, -6.5, -7.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(spread_band("s")).collect()]
    assert got == [
        "home_favored_7_plus",
        "home_favored_3_to_6_5",
        "home_favored_3_to_6_5",
        "home_favored_under_3",
        "pickem",
        "away_favored_under_3",
        "away_favored_3_to_6_5",
        "away_favored_3_to_6_5",
        "away_favored_7_plus",
        "missing_spread",
        "missing_spread",
    ]


def test_recent_form_band_keeps_null(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (1.0,), (None,)], "d double")
    got = [r[0] for r in df.select(recent_form_band(F.col("d"))).collect()]
    assert got == ["home_recent_form_worse", "recent_form_equal", "home_recent_form_better", None]
