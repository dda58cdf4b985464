"""Current state of the schedule feed and the per-row readings of it.

The feed lands as a bulk snapshot plus a change feed. A game's current row is its row
with the latest ``updated_at`` over both; at equal ``updated_at`` a change beats the
snapshot and the greater ``change_id`` wins. Late replays of old states compete like
any other row and lose to the newer state, whatever order they arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.functions import game_key, greater_flag, implied_probability, parse_round, pick_by_flag
from pregame.operators.latest import latest_per_key
from pregame.sources import read_snapshot, read_updates

# Seasons the tables cover.
DEFAULT_SEASONS = tuple(range(2010, 2025))

# Columns of a feed game image, in the feed's order.
FEED_COLUMNS = (
    "feed_game_id",
    "league",
    "season",
    "game_type",
    "week",
    "gameday",
    "gametime",
    "away_team",
    "home_team",
    "away_score",
    "home_score",
    "away_rest",
    "home_rest",
    "away_moneyline",
    "home_moneyline",
    "spread_line",
    "total_line",
    "div_game",
    "roof",
    "surface",
    "temp",
    "wind",
    "stadium",
    "notes",
    "updated_at",
)

# Ordering that decides the current row: newest state, then change over snapshot, then
# the later change.
CURRENT_ORDER = ("updated_at", "from_updates", "change_id")


def tag_feed_rows(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Both feeds stacked by column name, tagged with their origin.

    Snapshot rows get ``from_updates`` 0 and a NULL ``change_id``/``change_kind``.
    """
    snap_cols = [c for c in snapshot.columns if c not in ("change_id", "change_kind")]
    snap = snapshot.select(
        *snap_cols,
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("change_kind"),
        F.lit(0).alias("from_updates"),
    )
    upd = updates.select(*snap_cols, "change_id", "change_kind", F.lit(1).alias("from_updates"))
    return snap.unionByName(upd)


def current_feed_rows(snapshot: DataFrame, updates: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current row of every feed game, all seasons, keeping ``change_id`` and
    ``change_kind`` of the winning row (NULL when the snapshot row is current).

    The row is picked as a whole, so Spark cannot tell which columns are used later.
    ``columns`` names those that are: only they, the key and the ordering are then read.
    """
    rows = tag_feed_rows(snapshot, updates)
    if columns is not None:
        rows = rows.select(*[c for c in rows.columns if c in {"feed_game_id", *CURRENT_ORDER, *columns}])
    return latest_per_key(rows, ["feed_game_id"], CURRENT_ORDER)


def in_seasons(season_col: str, seasons: Sequence[int]) -> F.Column:
    lo, hi = min(seasons), max(seasons)
    if list(seasons) == list(range(lo, hi + 1)):
        return F.col(season_col).between(lo, hi)
    return F.col(season_col).isin(list(seasons))


def feed_current_state_of(
    snapshot: DataFrame,
    updates: DataFrame,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    columns: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """Current feed rows whose current season is in ``seasons``; ``columns`` unchanged."""
    current = current_feed_rows(snapshot, updates, ["season", *columns])
    cols = [c for c in FEED_COLUMNS if c in current.columns and c in {"season", *columns}]
    return current.where(in_seasons("season", seasons)).select(*cols)


def feed_current_state(spark: SparkSession, folder: str, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Current state of every feed game in seasons 2010-2024 (snapshot merged with changes)."""
    return feed_current_state_of(read_snapshot(spark, folder), read_updates(spark, folder), columns=columns)


def parse_week_of(current: DataFrame) -> DataFrame:
    return current.select("feed_game_id", F.col("week").alias("week_text"), parse_round("week").alias("week"))


def parse_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each current row's week text and its lenient integer reading (NULL when unreadable)."""
    return parse_week_of(feed_current_state(spark, folder, ["feed_game_id", "week"]))


def game_id_key_of(current: DataFrame) -> DataFrame:
    week = parse_round("week")
    return (
        current.select("feed_game_id", "season", "away_team", "home_team", week.alias("week_num"))
        .where(F.col("season").isNotNull() & F.col("week_num").isNotNull())
        .select("feed_game_id", game_key("season", "week_num", "away_team", "home_team").alias("game_id"))
    )


def game_id_key(spark: SparkSession, folder: str) -> DataFrame:
    """Readable game key of each current row whose season and week are usable."""
    return game_id_key_of(feed_current_state(spark, folder, ["feed_game_id", "week", "away_team", "home_team"]))


def outcome_and_winner_of(current: DataFrame) -> DataFrame:
    flag = greater_flag("home_score", "away_score")
    return current.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "feed_game_id",
        flag.alias("home_win"),
        pick_by_flag(flag, "home_team", "away_team").alias("winner_team"),
    )


def outcome_and_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Home-win flag and winner of every completed current row, any game type."""
    return outcome_and_winner_of(feed_current_state(spark, folder, ["feed_game_id", "away_team", "home_team", "away_score", "home_score"]))


def market_implied_probs_of(current: DataFrame) -> DataFrame:
    home = implied_probability("home_moneyline")
    away = implied_probability("away_moneyline")
    return current.select(
        "feed_game_id",
        home.alias("market_home_implied_prob"),
        away.alias("market_away_implied_prob"),
        (home - away).alias("market_implied_prob_diff"),
    )


def market_implied_probs(spark: SparkSession, folder: str) -> DataFrame:
    """Moneyline-implied win probabilities of each current row."""
    return market_implied_probs_of(feed_current_state(spark, folder, ["feed_game_id", "away_moneyline", "home_moneyline"]))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the same results over views named after the landed tables;
# the tests run them in DuckDB and compare.

CURRENT_ROWS_SQL = """
feed AS (
    SELECT *, CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS VARCHAR) AS change_kind, 0 AS from_updates
    FROM schedule_snapshot
    UNION ALL BY NAME
    SELECT *, 1 AS from_updates FROM schedule_updates
),
current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY feed_game_id
            ORDER BY updated_at DESC, from_updates DESC, change_id DESC NULLS LAST) AS rn
        FROM feed)
    WHERE rn = 1
),
current_state AS (
    SELECT * FROM current_rows WHERE season BETWEEN 2010 AND 2024
)"""

FEED_CURRENT_STATE_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT {", ".join(FEED_COLUMNS)} FROM current_state
"""

# Lenient week reading: trimmed decimal text, NULL when unreadable, an error when fractional.
WEEK_SQL = """CASE
    WHEN TRY_CAST(trim(week) AS DECIMAL(38, 6)) IS NULL THEN NULL
    WHEN TRY_CAST(trim(week) AS DECIMAL(38, 6)) = floor(TRY_CAST(trim(week) AS DECIMAL(38, 6)))
         AND NOT regexp_matches(trim(week), '^[+-]?[0-9]*[.][0-9]*[1-9][0-9]*$')
        THEN TRY_CAST(TRY_CAST(trim(week) AS DECIMAL(38, 6)) AS INTEGER)
    ELSE error('week is not a whole number') END"""

PARSE_WEEK_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT feed_game_id, week AS week_text, {WEEK_SQL} AS week FROM current_state
"""

GAME_ID_KEY_SQL = f"""
WITH {CURRENT_ROWS_SQL},
parsed AS (SELECT feed_game_id, season, away_team, home_team, {WEEK_SQL} AS week_num FROM current_state)
SELECT feed_game_id, printf('%d_W%02d_%s_at_%s', season, week_num, away_team, home_team) AS game_id
FROM parsed WHERE season IS NOT NULL AND week_num IS NOT NULL
"""

OUTCOME_AND_WINNER_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT feed_game_id,
       CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS home_win,
       CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS winner_team
FROM current_state WHERE home_score IS NOT NULL AND away_score IS NOT NULL
"""


def implied_probability_sql(x: str) -> str:
    """DuckDB form of the moneyline conversion, in double precision."""
    v = f"CAST({x} AS DOUBLE)"
    return f"(CASE WHEN {v} > 0 THEN 100.0::DOUBLE / ({v} + 100.0::DOUBLE) WHEN {v} < 0 THEN -{v} / (100.0::DOUBLE - {v}) END)"


MARKET_IMPLIED_PROBS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT feed_game_id,
       {implied_probability_sql("home_moneyline")} AS market_home_implied_prob,
       {implied_probability_sql("away_moneyline")} AS market_away_implied_prob,
       {implied_probability_sql("home_moneyline")} - {implied_probability_sql("away_moneyline")} AS market_implied_prob_diff
FROM current_state
"""
