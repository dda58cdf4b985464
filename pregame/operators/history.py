"""Long form and point-in-time history per entity.

``unpivot_sides`` turns one row per game into one row per side in a single scan
(``inline`` of a two-element array), and ``point_in_time_history`` computes every
running, trailing and lagged feature in one ``select``: all window expressions share one
partitioning and ordering, so the plan has one exchange on the entity, one sort and one
window operator. Every frame ends one row before the current row, so a row never sees
its own outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregame.functions import greater_flag, safe_ratio

# Defaults used when a team has no earlier game: sums and points 0, win rates one half,
# and seven days of rest.
COLD_START_WIN_PCT = 0.5
COLD_START_POINTS = 0.0
COLD_START_REST_DAYS = 7

SIDE_COLUMNS = ("team_id", "opponent_team", "is_home", "points_for", "points_against", "win")


def unpivot_sides(
    games: DataFrame,
    carry: Sequence[str] = ("game_id", "season", "week", "gameday"),
    home: str = "home_team",
    away: str = "away_team",
    home_score: str = "home_score",
    away_score: str = "away_score",
) -> DataFrame:
    """Two mirrored rows per game: the home side (``is_home`` 1) and the away side (0).

    ``win`` is 1 only when ``points_for > points_against``, so both sides of a tie get 0.
    """

    def side(team: str, opponent: str, is_home: int, pf: str, pa: str) -> Column:
        return F.struct(
            F.col(team).alias("team_id"),
            F.col(opponent).alias("opponent_team"),
            F.lit(is_home).alias("is_home"),
            F.col(pf).alias("points_for"),
            F.col(pa).alias("points_against"),
        )

    sides = F.array(side(home, away, 1, home_score, away_score), side(away, home, 0, away_score, home_score))
    return games.select(*carry, F.inline(sides)).withColumn("win", greater_flag("points_for", "points_against"))


def history_window(entity: Sequence[str], order: Sequence[str]) -> Window:
    """The per-entity ordering every history feature uses."""
    return Window.partitionBy(*entity).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def point_in_time_history(
    long_rows: DataFrame,
    entity: Sequence[str] = ("team_id",),
    order: Sequence[str] = ("season", "gameday", "week", "game_id", "is_home"),
    recent: int = 3,
    date_col: str = "gameday",
) -> DataFrame:
    """Append the fourteen pregame features computed from strictly earlier rows.

    History runs per ``entity`` without resetting between seasons (add ``season`` to
    ``entity`` for a per-season reset). The trailing means cover up to ``recent`` rows
    immediately before the current one.
    """
    w = history_window(entity, order)
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    last = w.rowsBetween(-recent, -1)

    def prior_sum(c: str) -> Column:
        return F.coalesce(F.sum(c).over(past), F.lit(0)).cast("bigint")

    def trailing_mean(c: str, default: float) -> Column:
        return F.coalesce(F.avg(F.col(c).cast("double")).over(last), F.lit(default))

    played = (F.row_number().over(w) - 1).cast("bigint")
    wins = prior_sum("win")
    pf = prior_sum("points_for")
    pa = prior_sum("points_against")
    previous_day = F.lag(date_col, 1).over(w)
    staged = long_rows.select(
        *long_rows.columns,
        played.alias("games_played_before"),
        wins.alias("cum_wins_before"),
        pf.alias("cum_points_for_before"),
        pa.alias("cum_points_against_before"),
        trailing_mean("points_for", COLD_START_POINTS).alias("pregame_last3_points_for_pg"),
        trailing_mean("points_against", COLD_START_POINTS).alias("pregame_last3_points_against_pg"),
        trailing_mean("win", COLD_START_WIN_PCT).alias("pregame_last3_win_pct"),
        previous_day.alias("previous_gameday"),
    )
    return staged.select(
        *long_rows.columns,
        "games_played_before",
        "cum_wins_before",
        (F.col("games_played_before") - F.col("cum_wins_before")).alias("cum_losses_before"),
        "cum_points_for_before",
        "cum_points_against_before",
        safe_ratio("cum_wins_before", "games_played_before", COLD_START_WIN_PCT).alias("pregame_win_pct"),
        safe_ratio("cum_points_for_before", "games_played_before", COLD_START_POINTS).alias("pregame_points_for_pg"),
        safe_ratio("cum_points_against_before", "games_played_before", COLD_START_POINTS).alias(
            "pregame_points_against_pg"
        ),
        "pregame_last3_points_for_pg",
        "pregame_last3_points_against_pg",
        "pregame_last3_win_pct",
        "previous_gameday",
        F.coalesce(F.datediff(date_col, "previous_gameday"), F.lit(COLD_START_REST_DAYS)).alias("days_rest_calc"),
    ).withColumns(
        {
            "pregame_point_diff_pg": F.col("pregame_points_for_pg") - F.col("pregame_points_against_pg"),
            "pregame_last3_point_diff_pg": F.col("pregame_last3_points_for_pg")
            - F.col("pregame_last3_points_against_pg"),
        }
    )


HISTORY_COLUMNS = (
    "games_played_before",
    "cum_wins_before",
    "cum_losses_before",
    "cum_points_for_before",
    "cum_points_against_before",
    "pregame_win_pct",
    "pregame_points_for_pg",
    "pregame_points_against_pg",
    "pregame_point_diff_pg",
    "pregame_last3_points_for_pg",
    "pregame_last3_points_against_pg",
    "pregame_last3_win_pct",
    "pregame_last3_point_diff_pg",
    "days_rest_calc",
)
