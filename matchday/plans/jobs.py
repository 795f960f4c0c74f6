"""Jobs over a folder of raw tables.

Each job takes a session and the folder holding ``raw_matches.parquet``,
``raw_player_stats.parquet``, ``raw_team_stats.parquet`` and
``page_files.parquet`` and returns a lazy DataFrame.  They compose the
operators of ``matchday.operators`` the way a scheduled job would; nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import analytics as A
from matchday.operators import cleaning as C
from matchday.operators import deciders as E
from matchday.operators import drivers as D
from matchday.operators import players as B
from matchday.operators import quality as K
from matchday.operators import ratings as Q
from matchday.operators import reports as R
from matchday.operators import scrape as P
from matchday.sources import html_tables as H
from matchday.operators import warehouse as W
from matchday.plans import runs
from matchday.plans.club_history import load_club_history
from matchday.plans.season_reports import season_reports, write_season_reports
from matchday.plans.store import store_for
from matchday.plans.team_names import unify_team_names
from matchday.sources import tables as S


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return W.fact_matches(S.raw_matches(spark, folder))


def _team_facts(spark: SparkSession, folder: str) -> DataFrame:
    raw = S.raw_matches(spark, folder)
    return W.fact_team_stats(S.raw_team_stats(spark, folder), raw)


def _season_facts(spark: SparkSession, folder: str, raw: DataFrame) -> DataFrame:
    """Team stats fact without match links: enough for means and season rows."""
    return W.fact_team_stats(S.raw_team_stats(spark, folder), raw, with_links=False)


def _performance(spark: SparkSession, folder: str) -> DataFrame:
    raw = S.raw_matches(spark, folder)
    return A.team_performance(W.fact_matches(raw), _season_facts(spark, folder, raw))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = S.raw_matches(spark, folder)
    facts = _season_facts(spark, folder, raw)
    return A.team_profile(A.team_performance(W.fact_matches(raw), facts), facts)


# Cleaning -------------------------------------------------------------------


def raw_match_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Raw match rows without copies and superseded loads."""
    return C.raw_match_dedup(S.raw_matches(spark, folder))


def raw_match_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw match rows with their data problems."""
    return C.raw_match_anomalies(S.raw_matches(spark, folder))


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Team texts that differ only in case, spacing or Unicode form."""
    return C.team_name_variants(
        S.raw_matches(spark, folder), S.raw_player_stats(spark, folder), S.raw_team_stats(spark, folder)
    )


# Warehouse ------------------------------------------------------------------


def dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team dimension from every team text in the raw matches."""
    return W.dim_teams(S.raw_matches(spark, folder))


def dim_players(spark: SparkSession, folder: str) -> DataFrame:
    """Player dimension from distinct player, team and position combinations."""
    return W.dim_players(S.raw_player_stats(spark, folder), S.raw_matches(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension for every day with a raw match."""
    return W.dim_date(S.raw_matches(spark, folder))


def fact_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match fact: dated, scored matches with keys and the result label."""
    return _matches(spark, folder)


def fact_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Player fact matching lines to player rows by name alone."""
    return W.fact_player_stats(S.raw_player_stats(spark, folder), S.raw_matches(spark, folder))


def fact_player_stats_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Player fact matching each line to its own player row."""
    return W.fact_player_stats_by_identity(S.raw_player_stats(spark, folder), S.raw_matches(spark, folder))


def fact_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Team stats fact with keys, xG difference, shot accuracy and match links."""
    return _team_facts(spark, folder)


# Analytics ------------------------------------------------------------------


def team_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away side rows of every match."""
    return A.team_sides(_matches(spark, folder))


def team_performance(spark: SparkSession, folder: str) -> DataFrame:
    """League table per scope."""
    return _performance(spark, folder)


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered league table per scope with positions."""
    return A.league_standings(_performance(spark, folder))


def win_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Per match side: result, xG difference and the team's stats."""
    raw = S.raw_matches(spark, folder)
    matches = W.fact_matches(raw)
    facts = W.fact_team_stats(S.raw_team_stats(spark, folder), raw, matches)
    return A.win_factors(matches, facts)


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readable match rows."""
    return A.match_summary(_matches(spark, folder))


def team_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Means of per-match team stats linked to matches, per team and scope."""
    raw = S.raw_matches(spark, folder)
    matches = W.fact_matches(raw)
    facts = W.fact_team_stats(S.raw_team_stats(spark, folder), raw, matches)
    return A.team_season_stats(matches, facts)


def player_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Player scores over name-matched lines."""
    return A.player_impact(S.raw_player_stats(spark, folder), S.raw_matches(spark, folder))


def player_impact_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Player scores over each player's own lines."""
    return A.player_impact_by_identity(S.raw_player_stats(spark, folder), S.raw_matches(spark, folder))


def team_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Standings joined with season shooting, discipline and possession."""
    return _profile(spark, folder)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlations of team metrics per scope."""
    return A.correlation_matrix(_profile(spark, folder))


def metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each team metric with points per scope."""
    return A.metric_correlations(A.correlation_matrix(_profile(spark, folder)))


def rank_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics ranked by correlation with points per scope."""
    return A.rank_correlations(A.correlation_matrix(_profile(spark, folder)))


def pooled_metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation with points over all team seasons pooled."""
    return A.pooled_metric_correlations(_profile(spark, folder))


# Reports --------------------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return C.player_lines(S.raw_player_stats(spark, folder))


def _standings(spark: SparkSession, folder: str) -> DataFrame:
    return A.league_standings(_performance(spark, folder))


def _match_log(spark: SparkSession, folder: str, names=None) -> DataFrame:
    raw = S.raw_matches(spark, folder)
    return R.team_match_log(W.fact_matches(raw), _season_facts(spark, folder, raw), names)


def match_list(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Each scope's matches in date order."""
    return R.match_list(_matches(spark, folder), n)


def result_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Result labels per scope with their shares."""
    return R.result_distribution(_matches(spark, folder))


def goals_per_round(spark: SparkSession, folder: str) -> DataFrame:
    """Mean goals per round beside the scope mean."""
    return R.goals_per_round(_matches(spark, folder))


def goal_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean home, away and total goals per scope."""
    return R.goal_averages(_matches(spark, folder))


def scoreline_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Final score frequencies per scope."""
    return R.scoreline_frequency(_matches(spark, folder))


def biggest_wins(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k widest winning margins per scope."""
    return R.biggest_wins(_matches(spark, folder), k)


def referee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, goals and result shares per referee."""
    return R.referee_summary(_matches(spark, folder))


def home_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Home crowd figures per team and scope."""
    return R.home_attendance(_matches(spark, folder))


def results_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Results and goals by weekday."""
    return R.results_by_weekday(_matches(spark, folder))


def monthly_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per match by month per competition."""
    return R.monthly_goals(_matches(spark, folder))


def season_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fixtures against a full double round robin per scope."""
    return R.season_completeness(_matches(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Record between every pair of teams per competition."""
    return R.head_to_head(_matches(spark, folder))


def season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per scope."""
    return R.season_totals(_matches(spark, folder), _lines(spark, folder))


def home_away_table(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away league tables."""
    return R.home_away_table(_matches(spark, folder))


def all_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's record over all seasons of a competition."""
    return R.all_time_table(_matches(spark, folder))


def clean_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sheets and scoring counts per team."""
    return R.clean_sheets(_matches(spark, folder))


def home_away_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away win rates for teams that played both sides."""
    return R.home_away_win_rates(_matches(spark, folder))


def xg_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Goals against expected goals per team."""
    return R.xg_performance(_matches(spark, folder))


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Five-match form line per team and match."""
    return R.team_form(_matches(spark, folder))


def unbeaten_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Longest unbeaten and winning runs per team."""
    return R.unbeaten_runs(_matches(spark, folder))


def standings_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """League table after each round."""
    return R.standings_by_round(_matches(spark, folder))


def compare_teams(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """Chosen teams ranked per metric."""
    return R.compare_teams(_profile(spark, folder), names)


def season_top_teams(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top k teams per scope."""
    return R.season_top_teams(_standings(spark, folder), k)


def season_over_season(spark: SparkSession, folder: str) -> DataFrame:
    """Points and position against the previous season."""
    return R.season_over_season(_standings(spark, folder))


def team_match_log(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """Match log of chosen teams with season stats."""
    return _match_log(spark, folder, names)


def venue_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away win percentage from the match log."""
    return R.venue_win_rate(_match_log(spark, folder))


def squad_stats_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Result and stats coverage per team and scope."""
    return R.squad_stats_coverage(_matches(spark, folder), S.raw_team_stats(spark, folder))


def top_scorers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Leading scorers per scope, ties at the cut included."""
    return R.top_scorers(_lines(spark, folder), k)


def player_per90(spark: SparkSession, folder: str, min_minutes: int = 900) -> DataFrame:
    """Per-90 rates for lines above a minutes threshold."""
    return R.player_per90(_lines(spark, folder), min_minutes)


def player_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Cards per team and scope."""
    return R.player_discipline(_lines(spark, folder))


def player_multi_team(spark: SparkSession, folder: str) -> DataFrame:
    """Player names listed for several teams in a scope."""
    return R.player_multi_team(_lines(spark, folder))


def player_goal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Team goals from results against players' goals."""
    return R.player_goal_reconciliation(_performance(spark, folder), _lines(spark, folder))


# Pages ----------------------------------------------------------------------

DEFAULT_TABLE_IDS = P.ALL_TABLES


def html_table_rows(spark: SparkSession, folder: str, table_ids=DEFAULT_TABLE_IDS) -> DataFrame:
    """Body rows of the chosen tables of every saved page."""
    return H.html_table_rows(S.page_files(spark, folder), table_ids)


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Expected tables, body rows and copies per saved page."""
    return P.page_validation(S.page_files(spark, folder))


def scrape_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw match rows from the saved fixture pages."""
    return P.scrape_matches(S.page_files(spark, folder))


def scrape_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Fixture rows that cannot be typed, with reasons."""
    return P.scrape_rejects(S.page_files(spark, folder))


def scrape_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw player lines from the saved player pages."""
    return P.scrape_player_stats(S.page_files(spark, folder))


def scrape_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One raw team season row per team from the squad pages."""
    return P.scrape_team_stats(S.page_files(spark, folder))


# Ratings, sketches and checks ------------------------------------------------


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo ratings per competition over all seasons in date order."""
    return Q.elo_ratings(_matches(spark, folder))


def massey_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares goal-difference ratings per scope."""
    return Q.massey_ratings(_matches(spark, folder))


def xg_expected_points(spark: SparkSession, folder: str) -> DataFrame:
    """Expected points from match xG against actual points."""
    return Q.xg_expected_points(A.team_sides(_matches(spark, folder)))


def attendance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate attendance quantiles per competition."""
    return K.attendance_quantiles(_matches(spark, folder))


def distinct_players_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct player names per competition."""
    return K.distinct_players_estimate(S.raw_player_stats(spark, folder))


def warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the star schema's not-null, unique and foreign-key rules."""
    raw = S.raw_matches(spark, folder)
    players = S.raw_player_stats(spark, folder)
    matches = W.fact_matches(raw)
    return K.warehouse_constraints(
        W.dim_teams(raw),
        W.dim_players(players, raw),
        W.dim_date(raw),
        matches,
        W.fact_player_stats(players, raw),
        W.fact_team_stats(S.raw_team_stats(spark, folder), raw, matches),
    )


# Stored runs ----------------------------------------------------------------
#
# These jobs write tables.  Their store is ``store_for(spark, folder, ...)``:
# one folder per input folder and purpose, so repeated calls converge on the
# same stored state and return the same rows.


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _raw(spark: SparkSession, folder: str):
    return S.raw_matches(spark, folder), S.raw_player_stats(spark, folder), S.raw_team_stats(spark, folder)


def warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six warehouse tables from the raw tables; report their sizes."""
    store = store_for(spark, folder, "warehouse")
    return runs.load_warehouse(store, *_raw(spark, folder))


def analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, then the four analytics tables from it; report their sizes."""
    store = store_for(spark, folder, "analytics")
    matches, players, teams = _raw(spark, folder)
    runs.load_warehouse(store, matches, players, teams)
    return runs.load_analytics(store, players, matches)


def scrape_raw_run(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape every saved page into the raw tables; report saved and rejected rows."""
    store = store_for(spark, folder, "scrape")
    matches, players, teams = _raw(spark, folder)
    return runs.scrape_into_raw(store, S.page_files(spark, folder), matches, players, teams, _now())[3]


def raw_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append newly scraped fixtures to the stored raw matches; the table after the append."""
    store = store_for(spark, folder, "append")
    scraped = P.split_fixtures(runs.stage_fixtures(store, S.page_files(spark, folder)))[0]
    after = runs.append_matches(store, S.raw_matches(spark, folder), scraped, _now())
    return after.drop("id", "scraped_at")


def league_run(spark: SparkSession, folder: str) -> DataFrame:
    """New pages to raw, warehouse and analytics; the resulting league standings."""
    store = store_for(spark, folder, "league")
    matches, players, teams = _raw(spark, folder)
    return runs.run_league(store, S.page_files(spark, folder), matches, players, teams, _now())


UPSERT_CUT = dt.datetime(2020, 1, 1)


def fact_matches_upsert(spark: SparkSession, folder: str, cut: dt.datetime = UPSERT_CUT) -> DataFrame:
    """Store the match fact of earlier loads, merge later loads in; the merged table."""
    store = store_for(spark, folder, "upsert")
    merged = runs.upsert_matches(store, S.raw_matches(spark, folder), cut)
    return merged.select(
        "raw_id",
        "competition",
        "season",
        "match_date",
        "home_team",
        "away_team",
        "round",
        "home_goals",
        "away_goals",
        "home_xg",
        "away_xg",
        "result",
        "venue",
        "attendance",
        "referee",
        "match_url",
        "action",
    )


def match_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome probabilities for each competition's latest season."""
    return Q.match_outcome_model(_matches(spark, folder))


def season_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Expected points and chance of finishing first per team, from the middle of each season."""
    return Q.season_projection(_matches(spark, folder))


def points_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much each playing metric tells about points with the others held equal, per competition."""
    return D.points_drivers(_profile(spark, folder))


def player_club_history(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored history of players' clubs up to date; one row per unbroken run of seasons at a club."""
    return load_club_history(store_for(spark, folder, "clubs"), S.raw_player_stats(spark, folder))


def referee_home_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Referee home-win shares against their scope's, with Wilson intervals."""
    return R.referee_home_bias(_matches(spark, folder))


def team_rolling_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Five-match rolling xG and goal means per team side."""
    return R.team_rolling_xg(_matches(spark, folder))


def position_benchmarks(spark: SparkSession, folder: str, min_minutes: int = 900) -> DataFrame:
    """Percentiles of each regular player among the others of the position in the season."""
    return B.position_benchmarks(_lines(spark, folder), min_minutes)


def player_season_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each player line beside the player's lines in other scopes, with seasons that repeat it exactly."""
    return B.player_season_consistency(_lines(spark, folder))


def team_name_unify(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw tables with one spelling per team; one row per spelling replaced in a table and scope."""
    matches, players, teams = _raw(spark, folder)
    tables = {"raw_matches": matches, "raw_player_stats": players, "raw_team_stats": teams}
    return unify_team_names(store_for(spark, folder, "team_names"), tables)


def season_deciders(spark: SparkSession, folder: str, places: int = 4) -> DataFrame:
    """Day on which each team was sure of one of the first places of its season, or out of reach of them."""
    return E.season_deciders(_matches(spark, folder), places)


def season_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON report per league season: totals, standings, rounds, venues, correlations and scorers."""
    reports = season_reports(
        season_totals(spark, folder),
        standings=league_standings(spark, folder),
        rounds=goals_per_round(spark, folder),
        venues=home_away_win_rates(spark, folder),
        correlations=metric_correlations(spark, folder),
        scorers=top_scorers(spark, folder),
    )
    return write_season_reports(store_for(spark, folder, "season_reports"), reports)
