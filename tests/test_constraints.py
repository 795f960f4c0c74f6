"""Constraint checks on small star-schema tables that break the rules on purpose."""

from matchday.operators.quality import warehouse_constraints


def test_every_broken_rule_is_counted(spark):
    # Made-up rows: repeated and missing keys, a repeated name, and references to nothing.
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = warehouse_constraints(
        table([(1, "a"), (1, "b"), (2, "b"), (3, None)], "team_id long, team_name string"),
        table([(10, "x", 1), (11, None, 9), (None, None, None), (None, "x", 2)], "player_id long, player_name string, team_id long"),
        table([(20, "2020-01-01"), (21, "2020-01-02")], "date_id int, full_date string"),
        table([(30, 20, 1, 7), (31, 22, 8, 7), (32, None, 2, 3)], "match_id long, date_id int, home_team_id long, away_team_id long"),
        table([(40, 10, 1), (40, 12, 1), (40, None, 5)], "stat_id long, player_id long, team_id long"),
        table([], "stat_id long, team_id long"),
    ).collect()
    assert len(found) == 18
    assert {(r.table_name, r.column_name, r.rule): r.violations for r in found if r.violations} == {
        ("dim_teams", "team_name", "not_null"): 1,
        ("dim_players", "player_name", "not_null"): 2,
        ("dim_teams", "team_id", "unique"): 2,
        ("dim_teams", "team_name", "unique"): 2,
        ("dim_players", "player_id", "unique"): 2,
        ("fact_player_stats", "stat_id", "unique"): 3,
        ("dim_players", "team_id", "foreign_key"): 1,
        ("fact_matches", "date_id", "foreign_key"): 1,
        ("fact_matches", "home_team_id", "foreign_key"): 1,
        ("fact_matches", "away_team_id", "foreign_key"): 2,
        ("fact_player_stats", "player_id", "foreign_key"): 1,
        ("fact_player_stats", "team_id", "foreign_key"): 1,
    }
