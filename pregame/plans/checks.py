"""Data-quality checks and monitoring over the feeds and the built tables.

All of them are aggregations (combined map-side before the shuffle) or anti-joins
against a dimension; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from pregame.functions import game_key, parse_round
from pregame.operators.columns import (
    drop_duplicate_labels,
    rename_synonyms,
    require_columns,
)
from pregame.plans import tables as T
from pregame.plans.feed_state import (
    CURRENT_ROWS_SQL,
    DEFAULT_SEASONS,
    WEEK_SQL,
    current_feed_rows,
    in_seasons,
)
from pregame.sources import SNAPSHOT, TEAM_DIRECTORY, UPDATES, read_snapshot, read_team_directory, read_updates

# ---------------------------------------------------------------- required columns


def required_columns_rows(frames: Mapping[str, DataFrame]) -> list[tuple[str, str, bool]]:
    """(table, column, present) for every required column of every given table."""
    missing = T.missing_by_table(frames)
    return [(table, c, c not in missing[table]) for table in frames for c in T.REQUIRED_BY_TABLE[table]]


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed table and required column, saying whether it is present.

    Decided from the tables' schemas, so it reads no data.
    """
    frames = {
        SNAPSHOT: read_snapshot(spark, folder),
        UPDATES: read_updates(spark, folder),
        TEAM_DIRECTORY: read_team_directory(spark, folder),
    }
    schema = T_.StructType(
        [
            T_.StructField("table_name", T_.StringType(), False),
            T_.StructField("column_name", T_.StringType(), False),
            T_.StructField("present", T_.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(required_columns_rows(frames), schema)


# ---------------------------------------------------------------- accounting of feed games

DROP_REASONS = ("season_out_of_scope", "not_regular", "missing_score", "bad_week", "duplicate_game_id", "kept")


def dropped_rows_by_reason_of(current: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """Count feed games by the first reason they are left out of games, or ``kept``.

    Among games that pass every filter, one per ``game_id`` is kept and the rest are
    duplicates, so both counts come from one aggregate: passing rows and distinct keys.
    """
    week = parse_round("week")
    reason = (
        F.when(F.col("season").isNull() | ~in_seasons("season", seasons), F.lit("season_out_of_scope"))
        .when(F.coalesce(F.col("game_type") != "REG", F.lit(True)), F.lit("not_regular"))
        .when(F.col("home_score").isNull() | F.col("away_score").isNull(), F.lit("missing_score"))
        .when(week.isNull(), F.lit("bad_week"))
    )
    tagged = current.select(
        reason.alias("reason"),
        F.when(reason.isNull(), game_key("season", week, "away_team", "home_team")).alias("game_id"),
    )
    early = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("games"))
    passing = tagged.where(F.col("reason").isNull()).agg(
        F.count(F.lit(1)).alias("passing"), F.count_distinct("game_id").alias("keys")
    )
    late = passing.select(
        F.explode(
            F.array(
                F.struct(F.lit("duplicate_game_id").alias("reason"), (F.col("passing") - F.col("keys")).alias("games")),
                F.struct(F.lit("kept").alias("reason"), F.col("keys").alias("games")),
            )
        ).alias("r")
    ).select("r.*")
    return early.unionByName(late).where(F.col("games") > 0)


def dropped_rows_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Why each feed game was left out of games, or that it was kept."""
    return dropped_rows_by_reason_of(
        current_feed_rows(read_snapshot(spark, folder), read_updates(spark, folder), T.SCHEDULE_REQUIRED)
    )


def duplicate_game_keys_of(current: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """``game_id`` values produced by two or more feed games, with the one games keeps."""
    rows = T.qualifying_games(current, seasons).select("game_id", "feed_game_id", "updated_at")
    return (
        rows.groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("feed_games"),
            F.max(F.struct("updated_at", "feed_game_id")).alias("latest"),
        )
        .where(F.col("feed_games") >= 2)
        .select("game_id", "feed_games", F.col("latest.feed_game_id").alias("latest_feed_game_id"))
    )


def duplicate_game_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check that completed regular-season feed games give unique game keys."""
    return duplicate_game_keys_of(
        current_feed_rows(read_snapshot(spark, folder), read_updates(spark, folder), T.SCHEDULE_REQUIRED)
    )


# ---------------------------------------------------------------- referential check


def unknown_team_codes_of(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Team codes used by games that the team table does not know (exact comparison)."""
    codes = games.select(
        "game_id", "season", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team_code")
    )
    unknown = codes.join(teams.select(F.col("team_id").alias("team_code")), "team_code", "left_anti")
    return unknown.groupBy("team_code").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def unknown_team_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Team codes in games with no equal team_id in the team table."""
    return unknown_team_codes_of(T.build_games(spark, folder), T.build_teams(spark, folder))


# ---------------------------------------------------------------- change-feed monitoring


def feed_revision_stats_of(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows, repeats, games touched and current changes per kind of change."""
    changes = updates.groupBy("change_id", "change_kind", "feed_game_id").agg(F.count(F.lit(1)).alias("copies"))
    current = (
        current_feed_rows(snapshot, updates, ())
        .where(F.col("from_updates") == 1)
        .select("change_id", F.lit(1).alias("is_current"))
    )
    return (
        changes.join(current, "change_id", "left")
        .groupBy("change_kind")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_changes"),
            F.count_distinct("feed_game_id").alias("games"),
            F.count(F.col("is_current")).alias("current_changes"),
        )
        .select(
            "change_kind",
            "rows",
            "distinct_changes",
            (F.col("rows") - F.col("distinct_changes")).alias("repeated_rows"),
            "games",
            "current_changes",
        )
    )


def feed_revision_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the change feed per kind of change."""
    return feed_revision_stats_of(read_snapshot(spark, folder), read_updates(spark, folder))


def late_change_rows_of(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Changes older than a state of the same game that was already known when they arrived.

    The snapshot is reduced to its newest state per game before the window, and copies
    of a change collapse first, so the window sees one row per distinct change.
    """
    known = snapshot.groupBy("feed_game_id").agg(F.max("updated_at").alias("updated_at")).select(
        "feed_game_id",
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("change_kind"),
        "updated_at",
    )
    changes = updates.select("change_id", "feed_game_id", "change_kind", "updated_at").distinct()
    w = (
        Window.partitionBy("feed_game_id")
        .orderBy(F.col("change_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        known.unionByName(changes)
        .withColumn("newest_known", F.max("updated_at").over(w))
        .where(F.col("change_id").isNotNull() & (F.col("updated_at") < F.col("newest_known")))
        .select("change_id", "feed_game_id", "change_kind", "updated_at", "newest_known")
    )


def late_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived after a newer state of their game was known."""
    return late_change_rows_of(read_snapshot(spark, folder), read_updates(spark, folder))


# ---------------------------------------------------------------- team directory history


def team_name_history_of(directory: DataFrame) -> DataFrame:
    """Every distinct full name per team with the seasons it was listed under.

    Names are compared exactly as stored; exact repeated listings count once.
    """
    df = rename_synonyms(drop_duplicate_labels(directory), T.TEAM_SYNONYMS)
    require_columns(df, ["team_id", "team_name", "season"], "team_directory")
    return df.groupBy("team_id", "team_name").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("listings"),
    )


def team_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Name history of each team from the per-season directory."""
    return team_name_history_of(read_team_directory(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_QUALIFIED_SQL = f"""{CURRENT_ROWS_SQL},
scoped AS (
    SELECT *, {WEEK_SQL} AS week_num FROM current_rows
),
qualified AS (
    SELECT printf('%d_W%02d_%s_at_%s', season, week_num, away_team, home_team) AS game_id, feed_game_id, updated_at
    FROM scoped
    WHERE season BETWEEN 2010 AND 2024 AND game_type = 'REG'
      AND home_score IS NOT NULL AND away_score IS NOT NULL AND week_num IS NOT NULL
)"""

DROPPED_ROWS_BY_REASON_SQL = f"""WITH {_QUALIFIED_SQL},
reasons AS (
    SELECT CASE
        WHEN season IS NULL OR season NOT BETWEEN 2010 AND 2024 THEN 'season_out_of_scope'
        WHEN game_type IS DISTINCT FROM 'REG' THEN 'not_regular'
        WHEN home_score IS NULL OR away_score IS NULL THEN 'missing_score'
        WHEN week_num IS NULL THEN 'bad_week' END AS reason
    FROM scoped
),
ranked AS (
    SELECT row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, feed_game_id DESC) AS rn FROM qualified
)
SELECT reason, count(*) AS games FROM reasons WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT CASE WHEN rn = 1 THEN 'kept' ELSE 'duplicate_game_id' END AS reason, count(*) AS games FROM ranked GROUP BY 1"""

DUPLICATE_GAME_KEYS_SQL = f"""WITH {_QUALIFIED_SQL}
SELECT game_id, count(*) AS feed_games, arg_max(feed_game_id, (updated_at, feed_game_id)) AS latest_feed_game_id
FROM qualified GROUP BY game_id HAVING count(*) >= 2"""

UNKNOWN_TEAM_CODES_SQL = f"""WITH {T.GAMES_SQL},
teams AS (SELECT DISTINCT team_abbr AS team_id FROM team_directory),
codes AS (
    SELECT game_id, season, home_team AS team_code FROM games
    UNION
    SELECT game_id, season, away_team FROM games
)
SELECT team_code, count(*) AS games, min(season) AS first_season, max(season) AS last_season
FROM codes WHERE team_code NOT IN (SELECT team_id FROM teams) GROUP BY team_code"""

FEED_REVISION_STATS_SQL = f"""WITH {CURRENT_ROWS_SQL},
distinct_changes AS (SELECT DISTINCT change_id, change_kind, feed_game_id FROM schedule_updates)
SELECT u.change_kind, count(*) AS rows,
       (SELECT count(*) FROM distinct_changes d WHERE d.change_kind = u.change_kind) AS distinct_changes,
       count(*) - (SELECT count(*) FROM distinct_changes d WHERE d.change_kind = u.change_kind) AS repeated_rows,
       count(DISTINCT u.feed_game_id) AS games,
       (SELECT count(*) FROM distinct_changes d JOIN current_rows c ON c.change_id = d.change_id
        WHERE d.change_kind = u.change_kind) AS current_changes
FROM schedule_updates u GROUP BY u.change_kind"""

LATE_CHANGE_ROWS_SQL = """
WITH changes AS (SELECT DISTINCT change_id, feed_game_id, change_kind, updated_at FROM schedule_updates),
known AS (
    SELECT c.change_id, c.feed_game_id, c.change_kind, c.updated_at,
        greatest(
            (SELECT max(s.updated_at) FROM schedule_snapshot s WHERE s.feed_game_id = c.feed_game_id),
            (SELECT max(p.updated_at) FROM changes p WHERE p.feed_game_id = c.feed_game_id AND p.change_id < c.change_id)
        ) AS newest_known
    FROM changes c
)
SELECT change_id, feed_game_id, change_kind, updated_at, newest_known FROM known WHERE updated_at < newest_known"""

TEAM_NAME_HISTORY_SQL = """
SELECT team_abbr AS team_id, team_full_name AS team_name, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS listings
FROM team_directory GROUP BY team_abbr, team_full_name"""

def _required_sql() -> str:
    values = []
    for table, columns in T.REQUIRED_BY_TABLE.items():
        for c in columns:
            names = [c, *T.ALTERNATIVES_BY_TABLE.get(table, {}).get(c, ())]
            values.append(f"('{table}', '{c}', {[n for n in names]})")
    described = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, column_name FROM (DESCRIBE {t})" for t in T.REQUIRED_BY_TABLE
    )
    return f"""
WITH req(table_name, column_name, names) AS (VALUES {", ".join(values)}),
cols AS ({described})
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM cols c WHERE c.table_name = r.table_name AND list_contains(r.names, c.column_name))
           AS present
FROM req r"""


REQUIRED_COLUMNS_CHECK_SQL = _required_sql()
