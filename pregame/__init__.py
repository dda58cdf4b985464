"""Point-in-time analytics for head-to-head fixtures on Spark.

The package turns a raw schedule feed (a bulk snapshot plus a change feed) and a
per-season team directory into four linked tables -- teams, games, team_games and
matchups -- whose features use only what was known before kickoff. On top of the
tables it runs grouped summaries, data-quality checks, model preparation,
classifier training and evaluation, and incremental or streaming refreshes.

Layout:

* ``functions``  -- Column -> Column helpers (parsing, keys, odds, bands).
* ``operators``  -- DataFrame -> DataFrame building blocks (column conforming,
  latest-row selection, point-in-time history, ranking metrics, model prep).
* ``sources``    -- readers for the feeds and writers for stored tables.
* ``plans``      -- the named jobs that compose operators into tables and reports.
* ``streaming``  -- Structured Streaming jobs that keep the tables current.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
