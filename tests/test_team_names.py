"""Unified team names against a count over plain rows, and the stored tables they leave."""

from collections import Counter, defaultdict

from matchday.functions.names import normal_team_name
from matchday.plans.store import TableStore
from matchday.plans.team_names import TEAM_COLUMNS, unify_team_names
from matchday.sources import tables as S


def expected(rows):
    """Replaced names and rewritten rows of {table: [row as dict]}."""
    cells = Counter(r[c] for t, cs in TEAM_COLUMNS.items() for r in rows[t] for c in cs if r[c] is not None)
    teams = defaultdict(list)
    for text, n in cells.items():
        teams[normal_team_name(text)].append((-n, text.encode(), text))
    new = {text: min(own)[2] for own in teams.values() for _, _, text in own}
    replaced, after = Counter(), {}
    for t, cs in TEAM_COLUMNS.items():
        after[t] = Counter(tuple((k, new.get(v, v) if k in cs else v) for k, v in r.items()) for r in rows[t])
        for r in rows[t]:
            replaced.update((t, r["competition"], r["season"], x, new[x]) for x in {r[c] for c in cs} - {None} if new[x] != x)
    return replaced, after


def test_every_team_gets_its_most_common_spelling(spark, folder, tmp_path):
    tables = {"raw_matches": S.raw_matches(spark, folder), "raw_player_stats": S.raw_player_stats(spark, folder), "raw_team_stats": S.raw_team_stats(spark, folder)}
    store = TableStore(spark, str(tmp_path / "store"))
    found = Counter({tuple(r)[:5]: r.rows for r in unify_team_names(store, tables).collect()})
    replaced, after = expected({t: [r.asDict() for r in df.collect()] for t, df in tables.items()})
    assert found == replaced and found
    stored = {t: store.read(t) for t in tables}
    for t, df in stored.items():
        assert df.columns == tables[t].columns
        assert Counter(tuple(r.asDict().items()) for r in df.collect()) == after[t]
    assert unify_team_names(TableStore(spark, str(tmp_path / "again")), stored).isEmpty()


def test_ties_and_missing_teams(spark, tmp_path):
    # Made-up rows: two spellings with two cells each, a match of a team against its own other spelling, NULL teams.
    matches = spark.createDataFrame([("L", "1", "Ab", "AB"), ("L", "1", "Ab", None), ("L", "2", None, None)], "competition string, season string, home_team string, away_team string")
    lines = spark.createDataFrame([("L", "1", "AB"), ("L", "1", None)], "competition string, season string, team string")
    store = TableStore(spark, str(tmp_path / "store"))
    found = unify_team_names(store, {"raw_matches": matches, "raw_player_stats": lines, "raw_team_stats": lines.limit(0)})
    assert {tuple(r) for r in found.collect()} == {("raw_matches", "L", "1", "Ab", "AB", 2)}
    assert sorted(map(str, (tuple(r)[2:] for r in store.read("raw_matches").collect()))) == ["('AB', 'AB')", "('AB', None)", "(None, None)"]
    assert store.read("raw_team_stats").isEmpty()
