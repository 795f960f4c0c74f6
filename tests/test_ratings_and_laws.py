"""Ratings against brute force, sketches against exact values, and laws of the tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.operators import ratings as Q
from matchday.plans import jobs


def test_elo_matches_a_plain_loop(spark, folder):
    matches = jobs.fact_matches(spark, folder)
    rows = matches.select("competition", "match_date", "raw_id", "home_team", "away_team", "result").collect()
    rows.sort(key=lambda r: (r.competition, r.match_date, r.raw_id))
    rating, peak, played = defaultdict(lambda: 1500.0), defaultdict(lambda: -math.inf), defaultdict(int)
    score = {"HOME_WIN": 1.0, "DRAW": 0.5, "AWAY_WIN": 0.0}
    for r in rows:
        h, a = (r.competition, r.home_team), (r.competition, r.away_team)
        e = 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400))
        d = 20 * (score[r.result] - e)
        rating[h] += d
        rating[a] -= d
        for k in (h, a):
            peak[k] = max(peak[k], rating[k])
            played[k] += 1
    got = {(r.competition, r.team_name): r for r in jobs.elo_ratings(spark, folder).collect()}
    assert set(got) == set(rating)
    for k, r in got.items():
        assert r.rating == pytest.approx(rating[k], abs=1e-9)
        assert r.peak == pytest.approx(peak[k], abs=1e-9)
        assert r.matches == played[k]
    per_comp = defaultdict(list)
    for (comp, _), r in got.items():
        per_comp[comp].append(r.rating)
    for ratings in per_comp.values():
        assert sum(ratings) == pytest.approx(1500 * len(ratings), abs=1e-6)


def test_massey_solves_the_least_squares_problem(spark, folder):
    matches = jobs.fact_matches(spark, folder).where("home_goals IS NOT NULL AND away_goals IS NOT NULL")
    got = {}
    for r in jobs.massey_ratings(spark, folder).collect():
        got.setdefault((r.competition, r.season), {})[r.team_name] = r.rating
    per_scope = defaultdict(list)
    for r in matches.select("competition", "season", "home_team", "away_team", "home_goals", "away_goals").collect():
        per_scope[(r.competition, r.season)].append(r)
    for scope, games in list(per_scope.items())[:6]:
        teams = sorted({g.home_team for g in games} | {g.away_team for g in games})
        idx = {t: i for i, t in enumerate(teams)}
        design = np.zeros((len(games), len(teams)))
        target = np.zeros(len(games))
        for n, g in enumerate(games):
            design[n, idx[g.home_team]] = 1
            design[n, idx[g.away_team]] = -1
            target[n] = g.home_goals - g.away_goals
        # The minimum-norm least-squares solution sums to zero on every connected group.
        expected = np.linalg.lstsq(design, target, rcond=None)[0]
        for t, i in idx.items():
            assert got[scope][t] == pytest.approx(expected[i], abs=1e-6)


def test_poisson_outcomes_against_direct_sums():
    mus = [(0.0, 0.0), (0.0, 1.3), (1.7, 0.0), (1.2, 0.8), (3.5, 2.25), (25.0, 24.0)]
    p_win, p_draw = Q.poisson_outcomes(np.array([m[0] for m in mus]), np.array([m[1] for m in mus]))

    def pmf(mu, k):
        if mu == 0:
            return 1.0 if k == 0 else 0.0
        return math.exp(k * math.log(mu) - mu - math.lgamma(k + 1))

    for i, (a, b) in enumerate(mus):
        win = sum(pmf(a, x) * pmf(b, y) for x in range(120) for y in range(x))
        draw = sum(pmf(a, x) * pmf(b, x) for x in range(120))
        assert p_win[i] == pytest.approx(win, abs=1e-12)
        assert p_draw[i] == pytest.approx(draw, abs=1e-12)


def test_outcome_model_beats_label_frequencies(spark, folder):
    pred = jobs.match_outcome_model(spark, folder)
    facts = jobs.fact_matches(spark, folder)
    rows = pred.join(facts.select("raw_id", "result"), "raw_id").collect()
    assert rows
    for r in rows:
        assert abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9
        assert min(r.p_home, r.p_draw, r.p_away) >= 0
    latest = {r.competition: r.season for r in rows}
    train = facts.where(F.col("competition").isin(list(latest))).collect()
    freq = defaultdict(lambda: defaultdict(int))
    for t in train:
        if t.season != latest[t.competition]:
            freq[t.competition][t.result] += 1
    model = base = 0.0
    for r in rows:
        p = {"HOME_WIN": r.p_home, "DRAW": r.p_draw, "AWAY_WIN": r.p_away}[r.result]
        f = freq[r.competition]
        model -= math.log(p)
        base -= math.log(max(f[r.result], 1e-12) / sum(f.values()))
    assert model < base


def test_sketches_are_close(spark, folder):
    matches = jobs.fact_matches(spark, folder).where("attendance IS NOT NULL")
    values = defaultdict(list)
    for r in matches.select("competition", "attendance").collect():
        values[r.competition].append(r.attendance)
    for r in jobs.attendance_quantiles(spark, folder).collect():
        v = sorted(values[r.competition])
        n = len(v)
        assert r.n == n and r.value in v
        below = sum(1 for x in v if x < r.value)
        at_or_below = sum(1 for x in v if x <= r.value)
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n
    raw = spark.read.parquet(f"{folder}/raw_player_stats.parquet")
    exact = {r.competition: r.n for r in raw.groupBy("competition").agg(F.count_distinct("player_name").alias("n")).collect()}
    for r in jobs.distinct_players_estimate(spark, folder).collect():
        assert abs(r.distinct_players - exact[r.competition]) <= 0.05 * exact[r.competition]


def test_league_laws(spark, folder):
    perf = jobs.team_performance(spark, folder)
    per_scope = perf.groupBy("competition", "season").agg(
        F.sum("wins").alias("w"), F.sum("losses").alias("l"), F.sum("draws").alias("d")
    )
    assert per_scope.where("w != l").count() == 0
    assert perf.where("points != 3 * wins + draws").count() == 0
    assert perf.where("matches_played != wins + draws + losses").count() == 0
    facts = jobs.fact_matches(spark, folder)
    wf = jobs.win_factors(spark, folder)
    assert wf.count() == 2 * facts.count()
    assert wf.groupBy("raw_id").count().where("count != 2").count() == 0
    split = jobs.home_away_table(spark, folder).groupBy("competition", "season", "team_name").agg(
        F.sum("played").alias("played"), F.sum("points").alias("split_points")
    )
    joined = split.join(perf, ["competition", "season", "team_name"])
    assert joined.count() == perf.count()
    assert joined.where("played != matches_played OR split_points != points").count() == 0
    h2h = jobs.head_to_head(spark, folder)
    assert h2h.where("matches != a_wins + b_wins + draws OR team_a >= team_b").count() == 0


def test_correlation_laws(spark, folder):
    m = jobs.correlation_matrix(spark, folder)
    rows = {(r.competition, r.season, r.metric_a, r.metric_b): r for r in m.collect()}
    for (c, s, a, b), r in rows.items():
        other = rows[(c, s, b, a)]
        assert r.r == other.r and r.n == other.n
        if r.r is not None:
            assert -1.0 <= r.r <= 1.0
        if a == b:
            assert r.r in (None, 1.0)


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = sorted(map(tuple, jobs.league_standings(spark, folder).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.league_standings(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_team_name_variants_against_brute_force(spark, folder):
    from matchday.functions.names import normal_team_name

    matches = spark.read.parquet(f"{folder}/raw_matches.parquet").select("home_team", "away_team").collect()
    singles = [
        r.team
        for t in ("raw_player_stats", "raw_team_stats")
        for r in spark.read.parquet(f"{folder}/{t}.parquet").select("team").collect()
        if r.team is not None
    ]
    texts = defaultdict(set)
    for r in matches:
        for t in (r.home_team, r.away_team):
            if t is not None:
                texts[normal_team_name(t)].add(t)
    for t in singles:
        texts[normal_team_name(t)].add(t)
    shared = {k: sorted(v) for k, v in texts.items() if len(v) >= 2}
    rows = defaultdict(int)
    for r in matches:
        for k in {normal_team_name(t) for t in (r.home_team, r.away_team) if t is not None} & set(shared):
            rows[k] += 1
    for t in singles:
        if normal_team_name(t) in shared:
            rows[normal_team_name(t)] += 1
    got = {r.norm_name: (r.variants, r.rows) for r in jobs.team_name_variants(spark, folder).collect()}
    assert got == {k: (v, rows[k]) for k, v in shared.items()}
    assert got


def test_a_hot_repeated_row_counts_once(spark, folder):
    """One fixture re-loaded a thousand times (made-up copies) changes no result."""
    raw = spark.read.parquet(f"{folder}/raw_matches.parquet")
    one = raw.where("match_url IS NOT NULL AND match_date IS NOT NULL AND home_goals IS NOT NULL").orderBy("id").limit(1)
    top = raw.agg(F.max("id")).first()[0]
    copies = one.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(1000)))).withColumn(
        "id", F.col("k") + top
    ).drop("k").select(*raw.columns)
    unlinked = one.withColumn("match_url", F.lit(None).cast("string"))
    unlinked_copies = unlinked.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(1000)))).withColumn(
        "id", F.col("k") + top + 5000
    ).drop("k").select(*raw.columns)
    hot = raw.unionByName(copies).unionByName(unlinked).unionByName(unlinked_copies)

    from matchday.operators import analytics as A
    from matchday.operators import warehouse as W

    def table(rows):
        facts = W.fact_matches(rows)
        return sorted(
            map(tuple, A.team_performance(facts, facts.limit(0).select(
                "competition", "season", F.col("home_team").alias("team_name"),
                F.lit(None).cast("decimal(5,2)").alias("possession"), F.lit(None).cast("decimal(6,2)").alias("ppda"),
            )).drop("team_id").collect()),
            key=str,
        )

    with_unlinked = raw.unionByName(unlinked)
    assert table(hot) == table(with_unlinked)
    assert W.fact_matches(hot).count() == W.fact_matches(with_unlinked).count()


def test_every_latest_match_is_predicted_even_if_misdated(spark):
    # Made-up league: Alfa beats everyone at home; one match of the latest season carries a date long before the first.
    rows, i = [], 0
    for year in (2020, 2021, 2022):
        for k, (h, a) in enumerate((h, a) for h in "ABCD" for a in "ABCD" if h != a):
            i += 1
            date = "1990-01-01" if (year, k) == (2022, 5) else f"{year}-0{1 + k // 3}-{10 + k}"
            goals = (3, 0) if h == "A" else (1, 1) if a != "A" else (0, 2)
            rows.append((i, "L", str(year), date, h, a, *goals, "HOME_WIN" if goals[0] > goals[1] else "DRAW" if goals[0] == goals[1] else "AWAY_WIN"))
    columns = "raw_id long, competition string, season string, d string, home_team string, away_team string, home_goals int, away_goals int, result string"
    matches = spark.createDataFrame(rows, columns).withColumn("match_date", F.to_date("d"))
    found = {r.raw_id: r for r in Q.match_outcome_model(matches).collect()}
    assert set(found) == {r[0] for r in rows if r[2] == "2022"}
    odd = next(r[0] for r in rows if r[3] == "1990-01-01")
    assert found[odd].p_home == found[odd].p_draw == pytest.approx(1 / 3) and found[odd].predicted == "HOME_WIN"
    assert all(found[r[0]].predicted == "HOME_WIN" for r in rows if r[2] == "2022" and r[4] == "A" and r[0] != odd)


def test_season_projection_keeps_its_laws_and_beats_carrying_on(spark, folder):
    facts = jobs.fact_matches(spark, folder)
    found = Q.season_projection(facts).toPandas()
    table = jobs.league_standings(spark, folder).toPandas().set_index(["competition", "season", "team_name"])
    found = found.set_index(["competition", "season", "team_name"])
    assert len(found) == len(table) and set(found.index) == set(table.index)
    assert (found.groupby(level=[0, 1]).p_first.sum() - 1).abs().max() < 1e-6
    assert (found.points_now <= found.exp_points + 1e-9).all() and (found.exp_points <= found.points_now + 3 * found.remaining + 1e-9).all()
    final, played = table.points[found.index], table.matches_played[found.index] - found.remaining
    assert (found.points_now <= final).all() and (played >= 0).all()
    carried = found.points_now + found.remaining * (found.points_now / played.clip(lower=1))
    first = (table.position[found.index] == 1).astype(float)
    even = 1 / found.groupby(level=[0, 1]).p_first.transform("size")
    assert ((found.exp_points - final) ** 2).mean() < ((carried - final) ** 2).mean()
    assert ((found.p_first - first) ** 2).mean() < ((even - first) ** 2).mean()


def test_season_projection_does_not_see_later_scores(spark):
    # Made-up season; only the scores after its middle differ.
    def season(goals):
        rows = [(i, "L", "2023", h, a, 1 if i < 6 else goals, 0, str(i)) for i, (h, a) in enumerate((h, a) for h in "ABCD" for a in "ABCD" if h != a)]
        df = spark.createDataFrame(rows, "raw_id long, competition string, season string, home_team string, away_team string, home_goals int, away_goals int, round string")
        result = F.when(F.col("home_goals") > 0, "HOME_WIN").otherwise("DRAW")
        return df.withColumns({"match_date": F.date_add(F.lit("2023-01-01").cast("date"), F.col("raw_id").cast("int")), "result": result})

    found = [sorted(map(tuple, Q.season_projection(season(g)).collect())) for g in (0, 5)]
    assert found[0] == found[1] and len(found[0]) == 4
