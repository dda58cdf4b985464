"""The four linked tables: teams, games, team_games and matchups.

Lineage: feed current state -> games -> team_games; games + team_games -> matchups.
Each builder takes DataFrames and returns a DataFrame in a fixed column order; the
``(spark, folder)`` wrappers read the landed feeds.

Shuffles, in order: one aggregation per feed game (current state), one per game key
(duplicate keys), one exchange on the team for the history window and one on the game
key to put both sides of a game back on one row. The games side of the final join is
already partitioned by the game key, so it does not move again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.functions import game_key, greater_flag, implied_probability, nan_to_null, parse_round, pick_by_flag, safe_ratio
from pregame.operators.columns import (
    MissingColumnsError,
    derive_if_present,
    drop_duplicate_labels,
    missing_columns,
    rename_synonyms,
    require_columns,
    select_optional,
)
from pregame.operators.history import COLD_START_POINTS, COLD_START_WIN_PCT, point_in_time_history, unpivot_sides
from pregame.operators.latest import first_per_key, latest_per_key
from pregame.plans.feed_state import (
    CURRENT_ROWS_SQL,
    DEFAULT_SEASONS,
    WEEK_SQL,
    current_feed_rows,
    implied_probability_sql,
    in_seasons,
)
from pregame.sources import SNAPSHOT, TEAM_DIRECTORY, UPDATES, read_snapshot, read_team_directory, read_updates

# ---------------------------------------------------------------- column lists

# Columns the schedule feeds must carry, checked by exact name.
SCHEDULE_REQUIRED = ("season", "game_type", "week", "gameday", "home_team", "away_team", "home_score", "away_score")

# Columns copied into games when the feed has them.
SCHEDULE_OPTIONAL = (
    "home_rest",
    "away_rest",
    "home_moneyline",
    "away_moneyline",
    "spread_line",
    "total_line",
    "div_game",
    "roof",
    "surface",
    "temp",
    "wind",
)

# Feed columns that the games table is made from; free text stays unread.
GAME_SOURCE_COLUMNS = (*SCHEDULE_REQUIRED, *SCHEDULE_OPTIONAL)

GAMES_CORE = ("game_id", "season", "week", "gameday", "home_team", "away_team", "home_score", "away_score")
GAMES_DERIVED = (
    "home_win",
    "winner_team",
    "market_home_implied_prob",
    "market_away_implied_prob",
    "market_implied_prob_diff",
    "sched_rest_diff",
)

# Canonical team columns and the feed synonyms accepted for each, in priority order.
TEAM_SYNONYMS = {
    "team_id": ("team_abbr", "team"),
    "team_name": ("team_full_name",),
    "team_conf": ("team_conference",),
    "team_division": ("team_div",),
}
TEAM_COLUMNS = ("team_id", "team_name", "team_nick", "team_conf", "team_division")

TEAM_GAMES_COLUMNS = (
    "game_id",
    "season",
    "week",
    "gameday",
    "team_id",
    "opponent_team",
    "is_home",
    "points_for",
    "points_against",
    "win",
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

# Side features copied into matchups with a home_ or away_ prefix.
SIDE_FEATURES = (
    "games_played_before",
    "cum_wins_before",
    "cum_losses_before",
    "pregame_win_pct",
    "pregame_points_for_pg",
    "pregame_points_against_pg",
    "pregame_point_diff_pg",
    "pregame_last3_win_pct",
    "pregame_last3_point_diff_pg",
    "days_rest_calc",
)

# Totals before a game, and the side features that follow from them, for column names with a prefix.
TOTALS_BEFORE = ("games_played_before", "cum_wins_before", "cum_points_for_before", "cum_points_against_before")


def _per_game(total: str, default: float) -> Callable[[str], Column]:
    return lambda side: safe_ratio(side + total, f"{side}games_played_before", default)


FROM_TOTALS: Mapping[str, Callable[[str], Column]] = {
    "cum_losses_before": lambda side: F.col(f"{side}games_played_before") - F.col(f"{side}cum_wins_before"),
    "pregame_win_pct": _per_game("cum_wins_before", COLD_START_WIN_PCT),
    "pregame_points_for_pg": _per_game("cum_points_for_before", COLD_START_POINTS),
    "pregame_points_against_pg": _per_game("cum_points_against_before", COLD_START_POINTS),
    "pregame_point_diff_pg": lambda side: FROM_TOTALS["pregame_points_for_pg"](side) - FROM_TOTALS["pregame_points_against_pg"](side),
}

# Home-minus-away differences: output name -> side feature, in output order.
SIDE_DIFFERENCES = (
    ("pregame_win_pct_diff", "pregame_win_pct"),
    ("pregame_points_for_pg_diff", "pregame_points_for_pg"),
    ("pregame_points_against_pg_diff", "pregame_points_against_pg"),
    ("pregame_point_diff_pg_diff", "pregame_point_diff_pg"),
    ("games_played_before_diff", "games_played_before"),
    ("cum_wins_before_diff", "cum_wins_before"),
    ("cum_losses_before_diff", "cum_losses_before"),
    ("last3_win_pct_diff", "pregame_last3_win_pct"),
    ("last3_point_diff_pg_diff", "pregame_last3_point_diff_pg"),
    ("calc_rest_diff", "days_rest_calc"),
)


# ---------------------------------------------------------------- required columns

# Required columns per landed table; a team key may appear under any of its synonyms.
REQUIRED_BY_TABLE: Mapping[str, Sequence[str]] = {
    SNAPSHOT: SCHEDULE_REQUIRED,
    UPDATES: SCHEDULE_REQUIRED,
    TEAM_DIRECTORY: ("team_id",),
}
ALTERNATIVES_BY_TABLE: Mapping[str, Mapping[str, Sequence[str]]] = {
    TEAM_DIRECTORY: {"team_id": TEAM_SYNONYMS["team_id"]},
}


def missing_by_table(frames: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """The required columns that each of the landed tables lacks."""
    return {t: missing_columns(df, REQUIRED_BY_TABLE[t], ALTERNATIVES_BY_TABLE.get(t)) for t, df in frames.items()}


def validate_feeds(frames: Mapping[str, DataFrame]) -> None:
    """Raise one error that names every table with missing columns, and all of those."""
    faults = {table: columns for table, columns in missing_by_table(frames).items() if columns}
    if faults:
        raise MissingColumnsError(faults)


# ---------------------------------------------------------------- teams


def conform_team_columns_of(directory: DataFrame) -> DataFrame:
    """Every directory row projected to the canonical team columns that exist."""
    df = rename_synonyms(drop_duplicate_labels(directory), TEAM_SYNONYMS)
    require_columns(df, ["team_id"], "team_directory")
    return select_optional(df, ["team_id"], TEAM_COLUMNS[1:])


def build_teams_of(directory: DataFrame, order: Sequence[str] = ("season",)) -> DataFrame:
    """One row per ``team_id``: its first listing by ``order`` (the earliest season).

    Ties on the ordering fall back to the remaining columns, so the result does not
    depend on how the directory is split into files.
    """
    df = rename_synonyms(drop_duplicate_labels(directory), TEAM_SYNONYMS)
    require_columns(df, ["team_id"], "team_directory")
    teams = select_optional(df, ["team_id"], TEAM_COLUMNS[1:])
    order = [c for c in order if c in df.columns and c not in teams.columns]
    picked = first_per_key(select_optional(df, ["team_id"], [*TEAM_COLUMNS[1:], *order]), ["team_id"], order)
    return picked.select(*teams.columns)


def conform_team_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Team directory rows under canonical column names, no row removed."""
    return conform_team_columns_of(read_team_directory(spark, folder))


def build_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed team dimension, one row per team."""
    return build_teams_of(read_team_directory(spark, folder))


# ---------------------------------------------------------------- games


def qualifying_games(
    current: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS, game_type: str = "REG", completed: bool = True
) -> DataFrame:
    """Current feed rows that make a game: in scope, of the given type, completed (or, if
    asked for, still to be played) and with a readable week; each gets its ``game_id``.
    Keys are not yet unique here."""
    require_columns(current, SCHEDULE_REQUIRED, "schedule feed")
    has_result = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    rows = current.where(
        in_seasons("season", seasons) & (F.col("game_type") == game_type) & (has_result if completed else ~has_result)
    )
    rows = rows.withColumn("week", parse_round("week")).where(F.col("week").isNotNull())
    rows = rows.withColumn("gameday", F.to_date("gameday"))
    for c in ("spread_line", "total_line"):
        if c in rows.columns:
            rows = rows.withColumn(c, nan_to_null(c))
    return rows.withColumn("game_id", game_key("season", "week", "away_team", "home_team"))


def finish_games(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Project kept rows to the games layout and derive outcome, market and rest columns.

    ``carry`` columns of ``rows`` are appended after the games columns.
    """
    df = select_optional(rows, GAMES_CORE, [*SCHEDULE_OPTIONAL, *carry])
    home_win = greater_flag("home_score", "away_score")
    df = df.withColumns(
        {"home_win": home_win, "winner_team": pick_by_flag(home_win, "home_team", "away_team")}
    )
    df = derive_if_present(df, "market_home_implied_prob", ["home_moneyline"], implied_probability)
    df = derive_if_present(df, "market_away_implied_prob", ["away_moneyline"], implied_probability)
    df = df.withColumn(
        "market_implied_prob_diff", F.col("market_home_implied_prob") - F.col("market_away_implied_prob")
    )
    df = derive_if_present(df, "sched_rest_diff", ["home_rest", "away_rest"], lambda h, a: h - a)
    front = [c for c in df.columns if c not in carry]
    return df.select(*front, *[c for c in carry if c in df.columns])


def resolve_game_keys(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``game_id``: the later ``updated_at``, then greater ``feed_game_id``."""
    keep = [c for c in (*GAMES_CORE, *SCHEDULE_OPTIONAL) if c in rows.columns]
    slim = rows.select(*keep, "updated_at", "feed_game_id", *[c for c in extra if c not in keep])
    return latest_per_key(slim, ["game_id"], ["updated_at", "feed_game_id"])


def build_games_with_source(current: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """Games followed by the ``feed_game_id``, ``updated_at`` and ``league`` of the row kept."""
    extra = ["league"] if "league" in current.columns else []
    resolved = resolve_game_keys(qualifying_games(current, seasons), extra)
    return finish_games(resolved, ["feed_game_id", "updated_at", *extra])


def build_games_of(current: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """One cleaned row per completed regular-season game, from current feed rows."""
    return finish_games(resolve_game_keys(qualifying_games(current, seasons)))


def build_games_from_feeds(snapshot: DataFrame, updates: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    validate_feeds({SNAPSHOT: snapshot, UPDATES: updates})
    return build_games_of(current_feed_rows(snapshot, updates, GAME_SOURCE_COLUMNS), seasons)


def build_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games table from the snapshot merged with the change feed."""
    return build_games_from_feeds(read_snapshot(spark, folder), read_updates(spark, folder))


# ---------------------------------------------------------------- team_games


def team_game_rows_of(games: DataFrame) -> DataFrame:
    """Two rows per game, one per side, with points for and against and the win flag."""
    return unpivot_sides(games)


unpivot_rows = team_game_rows_of


def team_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per side of every game."""
    return team_game_rows_of(build_games(spark, folder))


def build_team_games_of(games: DataFrame) -> DataFrame:
    """Two rows per game with each side's point-in-time form."""
    return point_in_time_history(unpivot_sides(games)).select(*TEAM_GAMES_COLUMNS)


PRIOR_TOTALS_COLUMNS = (
    "game_id",
    "team_id",
    "games_played_before",
    "cum_wins_before",
    "cum_losses_before",
    "cum_points_for_before",
    "cum_points_against_before",
    "pregame_win_pct",
    "pregame_points_for_pg",
    "pregame_points_against_pg",
    "pregame_point_diff_pg",
)
LAST3_COLUMNS = (
    "game_id",
    "team_id",
    "pregame_last3_points_for_pg",
    "pregame_last3_points_against_pg",
    "pregame_last3_win_pct",
    "pregame_last3_point_diff_pg",
)
REST_COLUMNS = ("game_id", "team_id", "previous_gameday", "days_rest_calc")


def team_prior_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's totals and per-game means over all strictly earlier games."""
    return point_in_time_history(unpivot_sides(build_games(spark, folder))).select(*PRIOR_TOTALS_COLUMNS)


def team_last3_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's means over its up to three previous games."""
    return point_in_time_history(unpivot_sides(build_games(spark, folder))).select(*LAST3_COLUMNS)


def team_rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each team's previous game (seven on its first row)."""
    return point_in_time_history(unpivot_sides(build_games(spark, folder))).select(*REST_COLUMNS)


def build_team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Team-game rows with history features, from both feeds."""
    return build_team_games_of(build_games(spark, folder))


def season_form_of(games: DataFrame) -> DataFrame:
    """Two rows per game with each side's form from earlier games of the same season."""
    return point_in_time_history(unpivot_sides(games), entity=("team_id", "season")).select(*TEAM_GAMES_COLUMNS)


def team_form_by_season_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Team-game rows whose history starts anew each season."""
    return season_form_of(build_games(spark, folder))


# ---------------------------------------------------------------- matchups


def sides_by_game(team_games: DataFrame, features: Sequence[str] = SIDE_FEATURES) -> DataFrame:
    """Both sides' features on one row per game, as ``home_*`` and ``away_*`` columns.

    A grouped pivot on ``game_id``: one exchange of the narrow feature rows, with the
    game key as the output partitioning. Totals travel instead of the means and differences
    that follow from them, since whole numbers take far less room; those are made afterwards.
    """
    is_home = F.col("is_home") == 1
    made = [c for c in features if c in FROM_TOTALS]
    moved = list(dict.fromkeys(x for c in features for x in (TOTALS_BEFORE if c in made else [c])))
    sides = {"home_": is_home, "away_": ~is_home}
    aggs = [F.max(F.when(own, F.col(c))).alias(side + c) for side, own in sides.items() for c in moved]
    found = team_games.select("game_id", "is_home", *moved).groupBy("game_id").agg(*aggs)
    # A side that is missing has no totals, so what follows from them stays null.
    known = {side: F.col(f"{side}games_played_before").isNotNull() for side in sides}
    value = lambda side, c: F.when(known[side], FROM_TOTALS[c](side)) if c in made else F.col(side + c)
    return found.select("game_id", *[value(side, c).alias(side + c) for side in sides for c in features])


def build_matchups_of(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Games with both sides' pregame form, home-minus-away differences and the target."""
    sides = sides_by_game(team_games)
    joined = games.join(sides, "game_id", "left")
    diffs = [(F.col("home_" + src) - F.col("away_" + src)).alias(out) for out, src in SIDE_DIFFERENCES]
    return joined.select(
        *games.columns,
        *["home_" + c for c in SIDE_FEATURES],
        *["away_" + c for c in SIDE_FEATURES],
        *diffs,
        F.col("home_win").alias("target_home_win"),
    )


def build_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Matchups table from both feeds."""
    games = build_games(spark, folder)
    return build_matchups_of(games, build_team_games_of(games))


MATCHUPS_SIDE_COLUMNS = (
    *["home_" + c for c in SIDE_FEATURES],
    *["away_" + c for c in SIDE_FEATURES],
    *[out for out, _ in SIDE_DIFFERENCES],
    "target_home_win",
)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the four tables over views named after the landed tables;
# the tests run them in DuckDB and compare with the Spark jobs.

_GAMES_COLUMNS_SQL = ", ".join([*GAMES_CORE, *SCHEDULE_OPTIONAL, *GAMES_DERIVED])

GAMES_SQL = f"""{CURRENT_ROWS_SQL},
qualified AS (
    SELECT *, {WEEK_SQL} AS week_num FROM current_state
    WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
),
keyed AS (
    SELECT printf('%d_W%02d_%s_at_%s', season, week_num, away_team, home_team) AS game_id,
           season, week_num AS week, CAST(gameday AS DATE) AS gameday, home_team, away_team,
           home_score, away_score, home_rest, away_rest, home_moneyline, away_moneyline,
           CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
           CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line,
           div_game, roof, surface, temp, wind, league, feed_game_id, updated_at
    FROM qualified WHERE week_num IS NOT NULL
),
games_src AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, feed_game_id DESC) AS rn
        FROM keyed)
    WHERE rn = 1
),
games_all AS (
    SELECT *,
           CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS home_win,
           CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS winner_team,
           {implied_probability_sql("home_moneyline")} AS market_home_implied_prob,
           {implied_probability_sql("away_moneyline")} AS market_away_implied_prob,
           {implied_probability_sql("home_moneyline")} - {implied_probability_sql("away_moneyline")}
               AS market_implied_prob_diff,
           CAST(home_rest - away_rest AS DOUBLE) AS sched_rest_diff
    FROM games_src
),
games AS (SELECT {_GAMES_COLUMNS_SQL} FROM games_all)"""


def _history_frame(frame: str) -> str:
    return f"OVER (PARTITION BY team_id ORDER BY season, gameday, week, game_id, is_home ROWS BETWEEN {frame})"


_PAST = _history_frame("UNBOUNDED PRECEDING AND 1 PRECEDING")
_LAST3 = _history_frame("3 PRECEDING AND 1 PRECEDING")

TEAM_GAMES_SQL = f"""{GAMES_SQL},
sides AS (
    SELECT game_id, season, week, gameday, home_team AS team_id, away_team AS opponent_team, 1 AS is_home,
           home_score AS points_for, away_score AS points_against FROM games
    UNION ALL
    SELECT game_id, season, week, gameday, away_team, home_team, 0, away_score, home_score FROM games
),
team_rows AS (
    SELECT *, CASE WHEN points_for > points_against THEN 1 ELSE 0 END AS win FROM sides
),
team_hist AS (
    SELECT *,
        CAST(count(*) {_PAST} AS BIGINT) AS games_played_before,
        CAST(coalesce(sum(win) {_PAST}, 0) AS BIGINT) AS cum_wins_before,
        CAST(coalesce(sum(points_for) {_PAST}, 0) AS BIGINT) AS cum_points_for_before,
        CAST(coalesce(sum(points_against) {_PAST}, 0) AS BIGINT) AS cum_points_against_before,
        coalesce(avg(CAST(points_for AS DOUBLE)) {_LAST3}, 0.0) AS l3_for,
        coalesce(avg(CAST(points_against AS DOUBLE)) {_LAST3}, 0.0) AS l3_against,
        coalesce(avg(CAST(win AS DOUBLE)) {_LAST3}, 0.5) AS l3_win,
        lag(gameday) OVER (PARTITION BY team_id ORDER BY season, gameday, week, game_id, is_home) AS previous_gameday
    FROM team_rows
),
team_means AS (
    SELECT *,
        CASE WHEN games_played_before = 0 THEN 0.5
             ELSE CAST(cum_wins_before AS DOUBLE) / games_played_before END AS pregame_win_pct,
        CASE WHEN games_played_before = 0 THEN 0.0
             ELSE CAST(cum_points_for_before AS DOUBLE) / games_played_before END AS pregame_points_for_pg,
        CASE WHEN games_played_before = 0 THEN 0.0
             ELSE CAST(cum_points_against_before AS DOUBLE) / games_played_before END AS pregame_points_against_pg
    FROM team_hist
),
team_games AS (
    SELECT game_id, season, week, gameday, team_id, opponent_team, is_home, points_for, points_against, win,
        games_played_before, cum_wins_before, games_played_before - cum_wins_before AS cum_losses_before,
        cum_points_for_before, cum_points_against_before,
        pregame_win_pct, pregame_points_for_pg, pregame_points_against_pg,
        pregame_points_for_pg - pregame_points_against_pg AS pregame_point_diff_pg,
        l3_for AS pregame_last3_points_for_pg, l3_against AS pregame_last3_points_against_pg,
        l3_win AS pregame_last3_win_pct, l3_for - l3_against AS pregame_last3_point_diff_pg,
        CAST(coalesce(date_diff('day', previous_gameday, gameday), 7) AS INTEGER) AS days_rest_calc,
        previous_gameday
    FROM team_means
)"""

_SIDE_SELECT = ",\n        ".join(
    [f"h.{c} AS home_{c}" for c in SIDE_FEATURES]
    + [f"a.{c} AS away_{c}" for c in SIDE_FEATURES]
    + [f"h.{src} - a.{src} AS {out}" for out, src in SIDE_DIFFERENCES]
)

MATCHUPS_SQL = f"""{TEAM_GAMES_SQL},
matchups AS (
    SELECT g.*,
        {_SIDE_SELECT},
        g.home_win AS target_home_win
    FROM games g
    LEFT JOIN team_games h ON h.game_id = g.game_id AND h.is_home = 1
    LEFT JOIN team_games a ON a.game_id = g.game_id AND a.is_home = 0
)"""

BUILD_GAMES_SQL = f"WITH {GAMES_SQL}\nSELECT * FROM games"
BUILD_TEAM_GAMES_SQL = f"WITH {TEAM_GAMES_SQL}\nSELECT * EXCLUDE (previous_gameday) FROM team_games"
TEAM_FORM_BY_SEASON_RESET_SQL = BUILD_TEAM_GAMES_SQL.replace("PARTITION BY team_id ORDER", "PARTITION BY team_id, season ORDER")
TEAM_PRIOR_TOTALS_SQL = f"WITH {TEAM_GAMES_SQL}\nSELECT {', '.join(PRIOR_TOTALS_COLUMNS)} FROM team_games"
TEAM_LAST3_FORM_SQL = f"WITH {TEAM_GAMES_SQL}\nSELECT {', '.join(LAST3_COLUMNS)} FROM team_games"
TEAM_REST_DAYS_SQL = f"WITH {TEAM_GAMES_SQL}\nSELECT {', '.join(REST_COLUMNS)} FROM team_games"
BUILD_MATCHUPS_SQL = f"WITH {MATCHUPS_SQL}\nSELECT * FROM matchups"
TEAM_GAME_ROWS_SQL = f"""WITH {TEAM_GAMES_SQL}
SELECT game_id, season, week, gameday, team_id, opponent_team, is_home, points_for, points_against, win FROM team_rows"""

_TEAM_CONFORMED_SQL = """
conformed AS (
    SELECT team_abbr AS team_id, team_full_name AS team_name, team_nick, team_conference AS team_conf,
           team_div AS team_division, season
    FROM team_directory
)"""

CONFORM_TEAM_COLUMNS_SQL = f"""WITH {_TEAM_CONFORMED_SQL}
SELECT team_id, team_name, team_nick, team_conf, team_division FROM conformed"""

BUILD_TEAMS_SQL = f"""WITH {_TEAM_CONFORMED_SQL},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY team_id
        ORDER BY season, team_name NULLS FIRST, team_nick NULLS FIRST, team_conf NULLS FIRST,
                 team_division NULLS FIRST) AS rn
    FROM conformed
)
SELECT team_id, team_name, team_nick, team_conf, team_division FROM ranked WHERE rn = 1"""
