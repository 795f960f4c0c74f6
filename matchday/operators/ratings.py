"""Team ratings and outcome models: Elo, Massey and Poisson expected points.

Elo is sequential by definition: each match moves the two ratings the next
match starts from.  The matches of a competition are therefore hash
partitioned by competition and sorted within the partition, and one pass over
the sorted rows (``mapInArrow``) keeps only the current rating of each team:
memory is bounded by the number of teams, never by the number of matches, and
competitions run in parallel.

Massey ratings are a least-squares problem per scope.  Spark first reduces the
matches to one row per ordered team pair (count and goal-difference sum); each
scope's small normal-equation system is then solved with NumPy, component by
component of its match graph.

This module is shipped to the executors by value; the Python it runs there
uses only the standard library, NumPy, pandas and PyArrow.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.functions import spread
from matchday.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCOPE = ("competition", "season")

# Elo parameters: starting rating, update factor K and the logistic scale.
ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

ELO_SCHEMA = T.StructType(
    [
        T.StructField("competition", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("peak", T.DoubleType()),
        T.StructField("matches", T.LongType()),
    ]
)

PREMATCH_SCHEMA = T.StructType(
    [
        T.StructField("raw_id", T.LongType()),
        T.StructField("competition", T.StringType()),
        T.StructField("home_rating", T.DoubleType()),
        T.StructField("away_rating", T.DoubleType()),
    ]
)

_SCORE = {"HOME_WIN": 1.0, "DRAW": 0.5, "AWAY_WIN": 0.0}


def _ordered_matches(matches: DataFrame) -> DataFrame:
    """Matches hash-partitioned by competition, in date then raw id order."""
    return (
        matches.select("competition", "match_date", "raw_id", "home_team", "away_team", "result")
        .repartition("competition")
        .sortWithinPartitions("competition", "match_date", "raw_id")
    )


def _elo_pass(emit_prematch: bool):
    def run(batches):
        ratings = {}  # (competition, team) -> [rating, peak, matches]
        pre = {"raw_id": [], "competition": [], "home_rating": [], "away_rating": []}
        for batch in batches:
            cols = batch.to_pydict()
            for comp, raw_id, home, away, result in zip(
                cols["competition"], cols["raw_id"], cols["home_team"], cols["away_team"], cols["result"]
            ):
                h = ratings.setdefault((comp, home), [ELO_START, -math.inf, 0])
                a = ratings.setdefault((comp, away), [ELO_START, -math.inf, 0])
                if emit_prematch:
                    pre["raw_id"].append(raw_id)
                    pre["competition"].append(comp)
                    pre["home_rating"].append(h[0])
                    pre["away_rating"].append(a[0])
                expected = 1.0 / (1.0 + 10.0 ** ((a[0] - h[0]) / ELO_SCALE))
                delta = ELO_K * (_SCORE.get(result, 0.5) - expected)
                h[0] += delta
                a[0] -= delta
                for r in (h, a):
                    r[1] = max(r[1], r[0])
                    r[2] += 1
            if emit_prematch and pre["raw_id"]:
                yield pa.RecordBatch.from_pydict(pre)
                pre = {k: [] for k in pre}
        if not emit_prematch:
            out = {
                "competition": [k[0] for k in ratings],
                "team_name": [k[1] for k in ratings],
                "rating": [v[0] for v in ratings.values()],
                "peak": [v[1] for v in ratings.values()],
                "matches": [v[2] for v in ratings.values()],
            }
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [
                        ("competition", pa.string()),
                        ("team_name", pa.string()),
                        ("rating", pa.float64()),
                        ("peak", pa.float64()),
                        ("matches", pa.int64()),
                    ]
                ),
            )

    return run


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Elo rating, peak and match count of every team per competition.

    Every team starts at 1500 in a competition and keeps its rating across
    seasons; each match moves 20 x (score - expected) from loser to winner.
    """
    return _ordered_matches(matches).mapInArrow(_elo_pass(False), ELO_SCHEMA)


def prematch_elo(matches: DataFrame) -> DataFrame:
    """Each match's home and away Elo ratings just before it was played."""
    return _ordered_matches(matches).mapInArrow(_elo_pass(True), PREMATCH_SCHEMA)


MASSEY_SCHEMA = T.StructType(
    [
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def solve_massey(edges: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings of one scope from per-pair counts and goal-difference sums.

    Minimises sum (r_home - r_away - gd)^2 with each connected group of teams
    summing to zero.  The normal equations are a graph Laplacian; each
    connected component gets its own small dense system (one equation
    replaced by the zero-sum constraint), so memory follows the largest
    group of teams that met, not the whole scope.
    """
    teams = sorted(set(edges["home_team"]) | set(edges["away_team"]))
    index = {t: i for i, t in enumerate(teams)}
    parent = list(range(len(teams)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    homes = [index[h] for h in edges["home_team"]]
    aways = [index[a] for a in edges["away_team"]]
    for i, j in zip(homes, aways):
        ri, rj = find(i), find(j)
        if ri != rj:
            parent[ri] = rj
    members = {}
    for i in range(len(teams)):
        members.setdefault(find(i), []).append(i)
    local = {}
    for group in members.values():
        for k, i in enumerate(group):
            local[i] = k
    systems = {root: (np.zeros((len(g), len(g))), np.zeros(len(g))) for root, g in members.items()}
    for i, j, c, gd in zip(homes, aways, edges["n"], edges["gd"]):
        lap, rhs = systems[find(i)]
        a, b = local[i], local[j]
        lap[a, a] += c
        lap[b, b] += c
        lap[a, b] -= c
        lap[b, a] -= c
        rhs[a] += gd
        rhs[b] -= gd
    ratings = np.zeros(len(teams))
    for root, group in members.items():
        lap, rhs = systems[root]
        lap[0, :] = 1.0  # replace one equation by "ratings sum to zero"
        rhs[0] = 0.0
        ratings[np.array(group)] = np.linalg.solve(lap, rhs)
    first = edges.iloc[0]
    return pd.DataFrame(
        {
            "competition": first["competition"],
            "season": first["season"],
            "team_name": teams,
            "rating": ratings,
        }
    )


def connected_groups(edges: DataFrame) -> DataFrame:
    """(scope, team_name, group) for teams linked by matches; group is its least team name.

    Minimum-label propagation: every team starts with the least name among
    itself and its opponents, then takes the least label of its opponents
    until nothing changes (as many rounds as the widest group's diameter).
    Each round is a join and an aggregation; its result is checkpointed in
    the session's checkpoint folder, so the plan never grows with the rounds.
    """
    spark = edges.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    checkpoint_dir(spark, fallback=f"{warehouse}/_checkpoints")
    pairs = edges.select(*SCOPE, F.col("home_team").alias("src"), F.col("away_team").alias("dst"))
    links = pairs.unionByName(pairs.select(*SCOPE, F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = links.distinct().checkpoint()
    labels = (
        links.groupBy(*SCOPE, "src")
        .agg(F.least(F.first("src"), F.min("dst")).alias("group"))
        .withColumnRenamed("src", "team_name")
        .checkpoint()
    )
    while True:
        spread = (
            links.join(labels.withColumnRenamed("team_name", "src"), [*SCOPE, "src"])
            .groupBy(*SCOPE, F.col("dst").alias("team_name"))
            .agg(F.min("group").alias("_offer"))
        )
        updated = (
            labels.join(spread, [*SCOPE, "team_name"], "left")
            .select(*SCOPE, "team_name", F.least("group", F.coalesce("_offer", "group")).alias("group"))
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("group", "_before"), [*SCOPE, "team_name"])
            .where(F.col("group") != F.col("_before"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def massey_ratings(matches: DataFrame) -> DataFrame:
    """Massey ratings from goal differences per scope, with each team's match count.

    Matches are reduced to one row per ordered team pair, the pairs are split
    into connected groups of teams, and each group's small least-squares
    system is solved on its own: no task ever holds more than one group.
    """
    scored = matches.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    edges = (
        scored.groupBy(*SCOPE, "home_team", "away_team")
        .agg(
            F.count("*").cast("double").alias("n"),
            F.sum(F.col("home_goals") - F.col("away_goals")).cast("double").alias("gd"),
        )
        .checkpoint()
    )
    groups = connected_groups(edges)
    keyed = edges.join(groups.withColumnRenamed("team_name", "home_team"), [*SCOPE, "home_team"])
    ratings = keyed.groupBy(*SCOPE, "group").applyInPandas(solve_massey, MASSEY_SCHEMA)
    counts = (
        scored.select(*SCOPE, F.explode(F.array("home_team", "away_team")).alias("team_name"))
        .groupBy(*SCOPE, "team_name")
        .agg(F.count("*").alias("matches"))
    )
    return ratings.join(counts, [*SCOPE, "team_name"])


def poisson_outcomes(mu_for: np.ndarray, mu_against: np.ndarray):
    """P(X > Y) and P(X = Y) for independent Poisson X, Y with the given means.

    Terms are summed far past the larger mean (mean + 12 sd + 30), in log
    space so large means do not underflow; a mean of 0 is a certain 0.
    """
    mu_for = np.asarray(mu_for, dtype=float)
    mu_against = np.asarray(mu_against, dtype=float)
    if len(mu_for) == 0:
        return np.zeros(0), np.zeros(0)
    top = float(max(mu_for.max(), mu_against.max()))
    k_max = int(math.ceil(top + 12.0 * math.sqrt(top) + 30.0))
    ks = np.arange(k_max + 1, dtype=float)
    log_fact = np.concatenate([[0.0], np.cumsum(np.log(ks[1:]))])

    def pmf(mu):
        with np.errstate(divide="ignore", invalid="ignore"):
            logp = ks[None, :] * np.log(mu)[:, None] - mu[:, None] - log_fact[None, :]
        p = np.exp(logp)
        zero = mu == 0
        if zero.any():
            p[zero] = 0.0
            p[zero, 0] = 1.0
        return p

    pf, pa_ = pmf(mu_for), pmf(mu_against)
    cdf_against = np.cumsum(pa_, axis=1)
    below = np.concatenate([np.zeros((len(mu_for), 1)), cdf_against[:, :-1]], axis=1)
    p_win = (pf * below).sum(axis=1)
    p_draw = (pf * pa_).sum(axis=1)
    return p_win, p_draw


@F.pandas_udf(T.DoubleType())
def _expected_points(mu_for: pd.Series, mu_against: pd.Series) -> pd.Series:
    p_win, p_draw = poisson_outcomes(mu_for.to_numpy(dtype=float), mu_against.to_numpy(dtype=float))
    return pd.Series(3.0 * p_win + p_draw)


def xg_expected_points(side_rows: DataFrame) -> DataFrame:
    """Expected points from match xG against actual points, per team and scope.

    ``side_rows`` are team sides (``team_sides``).  The Poisson sums run in an
    Arrow-batched pandas UDF over the two xG columns only.
    """
    rows = side_rows.where(F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull()).select(
        *SCOPE,
        "team_name",
        "points",
        _expected_points(F.col("xg_for").cast("double"), F.col("xg_against").cast("double")).alias("_xpts"),
    )
    agg = rows.groupBy(*SCOPE, "team_name").agg(
        F.count("*").cast("int").alias("matches"),
        F.sum("_xpts").alias("xpts"),
        F.sum("points").cast("int").alias("points"),
    )
    return agg.withColumn("xpts_diff", F.col("points") - F.col("xpts"))


# Outcome model -------------------------------------------------------------

#: Days of results that a team's form is taken from, and matches of a goalless-difference team mixed in.
FORM_DAYS, FORM_PRIOR = 730, 8


def team_form_at(matches: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``form`` to ``asked`` (competition, team_name, day and further columns): the team's mean goal difference by then.

    Counts the competition's matches of the two years up to and including ``day``, drawn
    towards 0 when there are few.  Questions and results run through one window
    per team, so any day can be asked about at the cost of one more row.
    """
    home = F.struct(F.col("home_team").alias("team_name"), (F.col("home_goals") - F.col("away_goals")).alias("gd"))
    away = F.struct(F.col("away_team").alias("team_name"), (F.col("away_goals") - F.col("home_goals")).alias("gd"))
    played = matches.select("competition", F.col("match_date").alias("day"), F.inline(F.array(home, away)))
    rows = played.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    recent = Window.partitionBy("competition", "team_name").orderBy(F.unix_date("day")).rangeBetween(-FORM_DAYS, 0)
    form = F.coalesce(F.sum("gd").over(recent), F.lit(0)) / (F.count("gd").over(recent) + FORM_PRIOR)
    return rows.withColumn("form", form).where("_asked").select(*asked.columns, "form")


def form_difference(matches: DataFrame, fixtures: DataFrame, day: Column, key: str = "raw_id") -> DataFrame:
    """``key`` and ``difference``, the home team's form less the away team's on ``day``, for every row of ``fixtures``."""
    side = lambda team, sign: F.struct(F.col(team).alias("team_name"), F.lit(sign).alias("_sign"))
    asked = fixtures.select(key, "competition", day.alias("day"), F.inline(F.array(side("home_team", 1), side("away_team", -1))))
    return team_form_at(matches, asked).groupBy(key).agg(F.sum(F.col("form") * F.col("_sign")).alias("difference"))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def _ordered_loglik(params, x, counts):
    t0, t1, beta = params
    if t1 <= t0:
        return -np.inf
    c0 = _sigmoid(t0 - beta * x)
    c1 = _sigmoid(t1 - beta * x)
    probs = np.stack([c0, c1 - c0, 1.0 - c1], axis=1)
    with np.errstate(divide="ignore"):
        return float((counts * np.log(np.clip(probs, 1e-300, 1.0))).sum())


def fit_ordered_logit(x: np.ndarray, counts: np.ndarray, prior: float = 0.5, steps: int = 60):
    """Ordered-logit fit of (away win, draw, home win) counts on a rating feature.

    ``counts`` has one row per feature value and columns (away, draw, home);
    a small prior count per label keeps every probability inside (0, 1).
    Damped Newton steps with numeric derivatives on the three parameters;
    the start (slope 0, cut points at the label frequencies) is the
    frequency model, and a step is only taken when the likelihood improves.
    """
    counts = np.asarray(counts, dtype=float)
    x = np.asarray(x, dtype=float)
    totals = counts.sum(axis=0) + prior
    f = totals / totals.sum()
    params = np.array([np.log(f[0] / (1 - f[0])), np.log((f[0] + f[1]) / (1 - f[0] - f[1])), 0.0])
    # The prior enters as one extra pseudo-observation per label at feature 0.
    x_all = np.concatenate([x, [0.0]])
    c_all = np.vstack([counts, np.full((1, 3), prior)])
    best = _ordered_loglik(params, x_all, c_all)
    h = 1e-4
    for _ in range(steps):
        grad = np.zeros(3)
        hess = np.zeros((3, 3))
        for i in range(3):
            e = np.zeros(3)
            e[i] = h
            grad[i] = (_ordered_loglik(params + e, x_all, c_all) - _ordered_loglik(params - e, x_all, c_all)) / (2 * h)
            for j in range(3):
                e2 = np.zeros(3)
                e2[j] = h
                hess[i, j] = (
                    _ordered_loglik(params + e + e2, x_all, c_all)
                    - _ordered_loglik(params + e - e2, x_all, c_all)
                    - _ordered_loglik(params - e + e2, x_all, c_all)
                    + _ordered_loglik(params - e - e2, x_all, c_all)
                ) / (4 * h * h)
        try:
            step = -np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = grad * 1e-3
        improved = False
        for scale in (1.0, 0.5, 0.25, 0.1, 0.01):
            trial = params + scale * step
            value = _ordered_loglik(trial, x_all, c_all)
            if np.isfinite(value) and value > best + 1e-12:
                params, best, improved = trial, value, True
                break
        if not improved:
            break
    return params


#: Form differences are binned to this width before fitting, so that a fit sees one row per bin with its label counts.
FORM_BIN = 0.1


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    first = rows.iloc[0]
    counts = rows[["away", "draw", "home"]].to_numpy(dtype=float)
    t0, t1, beta = fit_ordered_logit(rows["bin"].to_numpy(dtype=float) * FORM_BIN, counts)
    return pd.DataFrame({"competition": [first["competition"]], "matches": [first["matches"]], "t0": [t0], "t1": [t1], "beta": [beta]})


def outcome_chances(t0: Column, t1: Column, x: Column) -> tuple[Column, Column, Column]:
    """Chances of a home win, a draw and an away win in an ordered logit."""
    away, not_home = 1 / (1 + F.exp(x - t0)), 1 / (1 + F.exp(x - t1))
    return 1 - not_home, not_home - away, away


def match_outcome_model(matches: DataFrame) -> DataFrame:
    """Home, draw and away probabilities for every match of each competition's latest season.

    Feature: the difference of the teams' form over earlier days.  A match is
    predicted by an ordered logit that is fitted on the matches of earlier
    seasons dated before the month of the match; months that see the same matches share a fit.
    Where there are none, as for a match with a date long past, all three outcomes are equally likely.
    """
    seasons = matches.groupBy("competition").agg(
        F.max(F.struct(F.substring("season", 1, 4).try_cast("int").alias("y"), F.col("season").alias("s"))).alias("_latest"),
        F.count_distinct("season").alias("_seasons"),
    )
    comps = seasons.where("_seasons >= 2").select("competition", F.col("_latest.s").alias("_season"))
    month = F.trunc("match_date", "MM").alias("month")
    scoped = matches.join(comps, "competition").withColumn("latest", F.col("season") == F.col("_season"))
    featured = scoped.select("raw_id", "competition", "season", "latest", month, "result").join(
        form_difference(matches, scoped, F.date_sub("match_date", 1)), "raw_id"
    )
    label = lambda name: F.count_if(F.col("result") == name)
    bins = featured.where(~F.col("latest")).groupBy("competition", F.col("month").alias("_month"), F.round(F.col("difference") / FORM_BIN).alias("bin")).agg(
        label("AWAY_WIN").alias("away"), label("DRAW").alias("draw"), label("HOME_WIN").alias("home")
    )
    months = featured.where("latest").select("competition", "month").distinct()
    seen = months.join(bins, "competition").where("_month < month")
    seen = seen.groupBy("competition", "month", "bin").agg(*(F.sum(c).alias(c) for c in ("away", "draw", "home")))
    sizes = seen.groupBy("competition", "month").agg(F.sum(F.col("away") + F.col("draw") + F.col("home")).alias("matches"))
    # A later month sees all that an earlier one does, so equal numbers of matches are the same matches.
    fits = sizes.groupBy("competition", "matches").agg(F.min("month").alias("month"))
    models = seen.join(fits, ["competition", "month"]).groupBy("competition", "matches").applyInPandas(
        _fit_group, "competition string, matches long, t0 double, t1 double, beta double"
    )
    target = featured.where("latest").join(sizes.join(models, ["competition", "matches"]), ["competition", "month"], "left")
    chances = outcome_chances(F.col("t0"), F.col("t1"), F.col("beta") * F.col("difference"))
    names = ("p_home", "p_draw", "p_away")
    scored = target.select("raw_id", "competition", "season", *(F.coalesce(p, F.lit(1 / 3)).alias(n) for p, n in zip(chances, names)))
    best = F.greatest(*names)
    return scored.withColumn(
        "predicted", F.when(F.col("p_home") == best, "HOME_WIN").when(F.col("p_draw") == best, "DRAW").otherwise("AWAY_WIN")
    )


#: Seasons that a projection plays out, and the outcome chances of evenly matched teams and per goal of form difference.
PLAYED_OUT, EVEN_AWAY, EVEN_HOME, PER_GOAL = 400, -0.99, 0.16, 0.9
#: Seasons played out together in one task; a large league season is spread over as many tasks as it has blocks.
SEASON_BLOCK = 50


def season_projection(matches: DataFrame, seasons: int = PLAYED_OUT) -> DataFrame:
    """Expected final points and chance of finishing first for every team, seen from the middle of its season.

    The middle is the first day by which half of the scope's matches are
    played.  Later matches are won by chances that follow from the teams' form on that
    day.  Expected points add these up; the chance of finishing first is the share of ``seasons`` played out
    in which the team leads the table (ties by name).  Outcomes are drawn by a hash of fixture and season, so a
    rerun gives the same rows.
    """
    scope = ["competition", "season"]
    days = matches.groupBy(*scope, "match_date").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*scope)
    by_day = days.withColumn("_by", F.sum("n").over(whole.orderBy("match_date"))).withColumn("_all", F.sum("n").over(whole))
    cuts = by_day.where("2 * _by >= _all").groupBy(*scope).agg(F.min("match_date").alias("cut_date"))
    scoped = matches.join(cuts, scope).withColumn("later", F.col("match_date") > F.col("cut_date"))
    later = scoped.where("later").select("raw_id", *scope, "home_team", "away_team", "match_date", "round", "cut_date")
    win, draw, loss = outcome_chances(F.lit(EVEN_AWAY), F.lit(EVEN_HOME), PER_GOAL * F.col("difference"))
    later = later.join(form_difference(matches, later, F.col("cut_date")), "raw_id").withColumns({"win": win, "draw": draw, "loss": loss})

    def sides(df: DataFrame, home: Column, away: Column, *keep: str) -> DataFrame:
        side = lambda team, points: F.struct(F.col(team).alias("team_name"), points.alias("points"))
        return df.select(*scope, *keep, F.inline(F.array(side("home_team", home), side("away_team", away))))

    def points(won: Column, lost: Column) -> Column:
        return F.when(won, 3).when(lost, 0).otherwise(1)

    home_won, away_won = F.col("result") == "HOME_WIN", F.col("result") == "AWAY_WIN"
    now = sides(scoped.where("NOT later"), points(home_won, away_won), points(away_won, home_won))
    ahead = sides(later, 3 * F.col("win") + F.col("draw"), 3 * F.col("loss") + F.col("draw"))
    teams = now.withColumns({"now": F.col("points"), "left": F.lit(0)}).unionByName(ahead.withColumns({"now": F.lit(0), "left": F.lit(1)}))
    teams = teams.groupBy(*scope, "team_name").agg(
        F.sum("now").cast("int").alias("points_now"), F.sum("left").cast("int").alias("remaining"), F.sum("points").alias("exp_points")
    )
    # Fixtures and the points that teams start with are dealt out by block of seasons first and played out where they
    # are, so what is shuffled does not grow with the seasons played out.  A team without a match left takes part in all.
    start = teams.select(*scope, "team_name", "points_now")
    blocks = F.explode(F.sequence(F.lit(1), F.lit(seasons), F.lit(SEASON_BLOCK))).alias("block")
    dealt = later.select(*scope, "home_team", "away_team", "match_date", "round", "win", "draw").unionByName(start, allowMissingColumns=True)
    dealt = spread(dealt.select("*", blocks), *scope, "block")
    last = F.least(F.col("block") + SEASON_BLOCK - 1, F.lit(seasons))
    # What is drawn hangs on the fixture only, not on how many later matches there are or how they end.
    fixture = F.xxhash64("competition", "season", "home_team", "away_team", "match_date", "round", "played")
    drawn = F.pmod(fixture, F.lit(1 << 30)) / float(1 << 30)
    played = dealt.withColumn("played", F.explode(F.sequence("block", last))).withColumn("drawn", drawn)
    home_wins, away_wins = F.col("drawn") < F.col("win"), F.col("drawn") >= F.col("win") + F.col("draw")
    side = lambda team, points: F.struct(F.col(team).alias("team_name"), points.cast("int").alias("points"))
    match = F.array(side("home_team", points(home_wins, away_wins)), side("away_team", points(away_wins, home_wins)))
    gains = F.when(F.col("points_now").isNull(), match).otherwise(F.array(side("team_name", F.col("points_now"))))
    season = [*scope, "block", "played"]
    final = played.select(*season, F.inline(gains)).groupBy(*season, "team_name").agg(F.sum("points").alias("total"))
    first = final.groupBy(*season).agg(F.min(F.struct(-F.col("total"), "team_name"))["team_name"].alias("team_name"))
    firsts = first.groupBy(*scope, "team_name").agg((F.count("*") / seasons).alias("p_first"))
    return teams.join(cuts, scope).join(firsts, [*scope, "team_name"], "left").select(
        *scope, "team_name", "cut_date", "points_now", "remaining", F.col("exp_points").cast("double").alias("exp_points"), F.coalesce("p_first", F.lit(0.0)).alias("p_first")
    )
