"""Points regression against a direct least-squares solution, and players' club spells against walking through the seasons."""

from collections import defaultdict

import numpy as np
import pytest

from matchday.operators.drivers import METRICS, points_drivers
from matchday.plans import jobs
from matchday.plans.club_history import load_club_history
from matchday.plans.store import TableStore
from matchday.sources import tables as S


def test_points_drivers_equal_direct_least_squares(spark, folder):
    profile = jobs.team_profile(spark, folder)
    found = defaultdict(dict)
    for r in points_drivers(profile).collect():
        found[r.competition][r.metric] = r
    own = defaultdict(list)
    for r in profile.collect():
        if all(r[m] is not None for m in METRICS):
            own[r.competition].append([float(r[c]) / (1 if c == "possession" else r.matches_played) for c in (*METRICS, "points")])
    assert set(found) == set(own)
    for competition, rows in own.items():
        x = np.array(rows)
        fixed = len(x) > 5 and (x.std(axis=0) > 0).all() and np.linalg.matrix_rank(np.c_[np.ones(len(x)), x[:, :5]]) == 6
        for i, m in enumerate(METRICS):
            r = found[competition][m]
            assert r.n == len(x) and (r.beta is None) == (r.r2 is None) == (not fixed)
            if fixed:
                z = (x - x.mean(axis=0)) / x.std(axis=0)
                beta, *_ = np.linalg.lstsq(z[:, :5], z[:, 5], rcond=None)
                assert r.beta == pytest.approx(beta[i], abs=1e-6)
                assert r.r2 == pytest.approx(1 - ((z[:, 5] - z[:, :5] @ beta) ** 2).mean(), abs=1e-6)


def test_points_drivers_without_a_unique_fit(spark):
    # Made-up team seasons: fouls follow from shots in one league, the other has too few rows.
    pick = np.random.default_rng(1)
    rows = [("A", 10, float(50 + p), int(s), int(t), int(3 * s), int(o), int(q)) for p, s, t, o, q in pick.integers(1, 30, (12, 5))]
    rows += [("B", 10, 50.0, 5, 6, 7, i, i) for i in range(5)]
    profile = spark.createDataFrame(rows, "competition string, matches_played int, possession double, shots int, shots_on_target int, fouls int, offsides int, points int")
    found = points_drivers(profile).collect()
    assert {(r.competition, r.n, r.beta, r.r2) for r in found} == {("A", 12, None, None), ("B", 5, None, None)} and len(found) == 10


def spells(rows):
    """Spells of (player, team, season, goals, minutes) rows by walking through the seasons."""
    seasons = sorted({r[2] for r in rows}, key=lambda s: (int(s[:4]), s))
    out = []
    for player, team in {r[:2] for r in rows}:
        run = None
        for season in [*seasons, None]:
            own = [r for r in rows if r[:3] == (player, team, season)]
            if own:
                run = [*(run or []), (season, own)]
            elif run:
                lines = [r for _, x in run for r in x]
                total = lambda k: sum(r[k] for r in lines if r[k] is not None) if any(r[k] is not None for r in lines) else None
                out.append(("L", player, team, run[0][0], run[-1][0], len(run), len(lines), total(3), total(4), run[-1][0] == seasons[-1]))
                run = None
    return sorted(out, key=str)


def test_loading_season_by_season_equals_loading_all_at_once(spark, tmp_path):
    shape = S.RAW_PLAYER_STATS
    rows = [
        ("Ana", "X", "2019", 1, 90), ("Ana", "X", "2020-21", None, 10), ("Ana", "X", "2022", 2, None), ("Bo", "X", "2020-21", None, None),
        ("Bo", "Y", "2020-21", 3, 5), ("Bo", "Y", "2021", 1, 5), ("Bo", "Y", "2021", 1, 7), ("Bo", "Y", "2022", 1, 5), ("Cy", "Z", "2021", 0, 1),
    ]

    def lines(rows):  # a row keeps its id in every load
        cells = [{"id": hash(r) % 10**9, "competition": "L", "season": s, "player_name": p, "team": t, "goals": g, "minutes_played": m} for r in rows for p, t, s, g, m in [r]]
        return spark.createDataFrame([tuple(c.get(f) for f in shape.names) for c in cells], shape)

    got = lambda df: sorted(map(tuple, df.collect()), key=str)
    store = TableStore(spark, str(tmp_path / "by_season"))
    for season in ("2019", "2020-21", "2021", "2022"):
        part = [r for r in rows if r[2] <= season]
        assert got(load_club_history(store, lines(part))) == spells(part)
    versions = store.versions("player_clubs")
    assert got(load_club_history(store, lines(rows))) == spells(rows) and store.versions("player_clubs") == versions
    late = rows + [("Cy", "Z", "2019-20", 4, 4)]  # a season that comes late splits spells over it
    assert got(load_club_history(store, lines(late))) == spells(late)


def test_every_player_line_is_in_one_spell(spark, folder, tmp_path):
    players = S.raw_player_stats(spark, folder)
    found = load_club_history(TableStore(spark, str(tmp_path)), players).toPandas()
    from matchday.operators.cleaning import player_lines

    assert found.lines.sum() == player_lines(players).where("team IS NOT NULL").count()
    assert not found.duplicated(["competition", "player_name", "team", "first_season"]).any()
