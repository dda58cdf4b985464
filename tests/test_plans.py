"""Plan shape: no Python UDFs, one exchange for the history window, pruned scans."""

from __future__ import annotations

from pregame.plans import reports
from pregame.plans import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_uses_one_exchange_on_team_and_no_python(spark, sf001):
    plan = _plan(T.build_team_games(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning(team_id") == 1
    assert plan.count("Window [") >= 1


def test_summary_scans_only_needed_columns(spark, sf001):
    plan = reports.season_summary(spark, sf001)._jdf.queryExecution().sparkPlan()
    scans = plan.collectLeaves()
    names = {c.split("#")[0] for i in range(scans.size()) for c in scans.apply(i).output().mkString(" ").split()}
    assert {"home_score", "season"} <= names
    assert not names & {"notes", "stadium", "gametime"}


def test_matchups_move_totals_and_no_means(spark, sf001):
    plan = T.sides_by_game(T.build_team_games(spark, sf001))._jdf.queryExecution().sparkPlan().toString()
    grouped = [line for line in plan.splitlines() if "partial_max(CASE WHEN (is_home" in line]
    assert grouped and all("cum_points_for_before" in line and "_pg" not in line.replace("last3_point_diff_pg", "") for line in grouped)
