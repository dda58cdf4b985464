"""Column -> Column helpers.

Every helper returns a built-in Spark expression, so it stays inside whole-stage code
generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """Turn NaN into NULL. In Spark NaN is a value that compares above every number,
    so a NaN spread would otherwise land in the top band."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


#: A decimal number with a fraction, however small; a decimal cast would round it away.
PARTLY = r"^[+-]?[0-9]*\.[0-9]*[1-9][0-9]*$"


def parse_round(text: ColumnLike, error_label: str = "week") -> Column:
    """Read round text such as ``'7'``, ``'07'``, ``' 7 '`` or ``'7.0'`` as an integer.

    Surrounding white space is ignored and the text is read as a decimal number; null,
    empty or non-numeric text gives NULL. A number that is not whole fails the job
    instead of being truncated. Decimal parsing keeps ``'NaN'`` and ``'Infinity'`` out.
    """
    raw = _col(text)
    number = F.trim(raw.cast("string")).try_cast("decimal(38,6)")
    return (
        F.when(number.isNull(), F.lit(None).cast("int"))
        .when((number == F.floor(number)) & ~F.trim(raw.cast("string")).rlike(PARTLY), number.try_cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{error_label} is not a whole number: "), raw.cast("string"))).cast("int")
        )
    )


def game_key(season: ColumnLike, week: ColumnLike, away: ColumnLike, home: ColumnLike) -> Column:
    """Readable game key ``<season>_W<week>_<away>_at_<home>``.

    The week is zero-padded to at least two digits and never cut (``100`` stays
    ``100``), which is why this uses ``%02d`` rather than ``lpad``. Team codes are used
    exactly as stored.
    """
    return F.format_string("%d_W%02d_%s_at_%s", _col(season), _col(week), _col(away), _col(home))


def greater_flag(a: ColumnLike, b: ColumnLike) -> Column:
    """1 when ``a`` is strictly greater than ``b``, else 0 (a tie is 0)."""
    return (_col(a) > _col(b)).cast("int")


def pick_by_flag(flag: ColumnLike, when_one: ColumnLike, otherwise: ColumnLike) -> Column:
    """``when_one`` where the flag is 1, otherwise ``otherwise``."""
    return F.when(_col(flag) == 1, _col(when_one)).otherwise(_col(otherwise))


def implied_probability(odds: ColumnLike) -> Column:
    """Win probability implied by American odds ``x``.

    ``100 / (x + 100)`` for positive odds, ``-x / (100 - x)`` for negative odds and NULL
    for 0 or NULL. The two sides of a game are not normalised.
    """
    x = _col(odds).cast("double")
    return F.when(x > 0, F.lit(100.0) / (x + 100.0)).when(x < 0, -x / (F.lit(100.0) - x))


def safe_ratio(num: ColumnLike, den: ColumnLike, default: float) -> Column:
    """``num / den`` in double precision, or ``default`` when the denominator is 0."""
    den = _col(den)
    return F.when(den != 0, _col(num).cast("double") / den.cast("double")).otherwise(F.lit(float(default)))


# Point-spread bands and their labels, from the home side's view. Edges close away
# from zero on both sides: 3 and -3 fall in the 3-to-6.5 bands, 7 and -7 in the 7-plus
# bands.
SPREAD_BANDS = (
    "home_favored_7_plus",
    "home_favored_3_to_6_5",
    "home_favored_under_3",
    "pickem",
    "away_favored_under_3",
    "away_favored_3_to_6_5",
    "away_favored_7_plus",
    "missing_spread",
)


def spread_band(spread: ColumnLike) -> Column:
    """Band label of a pregame spread (positive favours home); NULL or NaN is missing."""
    s = nan_to_null(spread)
    return (
        F.when(s.isNull(), F.lit("missing_spread"))
        .when(s >= 7, F.lit("home_favored_7_plus"))
        .when(s >= 3, F.lit("home_favored_3_to_6_5"))
        .when(s > 0, F.lit("home_favored_under_3"))
        .when(s == 0, F.lit("pickem"))
        .when(s > -3, F.lit("away_favored_under_3"))
        .when(s > -7, F.lit("away_favored_3_to_6_5"))
        .otherwise(F.lit("away_favored_7_plus"))
    )


def sign_band(value: ColumnLike, negative: str, zero: str, positive: str) -> Column:
    """Label by sign; NULL stays NULL. Zero is tested exactly, without rounding."""
    v = _col(value)
    return F.when(v < 0, F.lit(negative)).when(v == 0, F.lit(zero)).when(v > 0, F.lit(positive))


def recent_form_band(diff: ColumnLike) -> Column:
    """Sign band of the home-minus-away last-three-games point differential."""
    return sign_band(diff, "home_recent_form_worse", "recent_form_equal", "home_recent_form_better")


def rest_band(diff: ColumnLike) -> Column:
    """Sign band of the home-minus-away computed rest."""
    return sign_band(diff, "home_less_rest", "equal_rest", "home_more_rest")


def tenth_bin(p: ColumnLike) -> Column:
    """Lower edge of the tenth that a probability falls in: 0.0, 0.1, ... 0.9 (1.0 for 1)."""
    return F.floor(_col(p) * 10) / 10.0
