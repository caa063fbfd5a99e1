"""Model pieces: assignments, neighbours, oversampling, tree Shapley values, AUC, tiers and actions."""

from __future__ import annotations

import math
import random
import tracemalloc
from decimal import Decimal

import numpy as np
import pytest
from helpers import rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from sellerpulse.functions.ranking import with_position, with_running_total
from sellerpulse.functions.stats import exact_auc
from sellerpulse.model import explain, sampling, training
from sellerpulse.operators import evaluation as E
from sellerpulse.operators import portfolio as D
from sellerpulse.operators import scoring as R


# Rows built below are made up for the tests.


def _cohort(spark, n_pos, n_neg, dims=3, seed=7):
    rng = random.Random(seed)
    rows = [
        (f"SL-{i:010d}", 1 if i < n_pos else 0, [rng.uniform(0, 10) + (3 if i < n_pos else 0) for _ in range(dims)])
        for i in range(n_pos + n_neg)
    ]
    return spark.createDataFrame(rows, "seller_id string, label int, features array<double>")


def test_split_sizes_and_stability(spark):
    cohort = _cohort(spark, 23, 98)
    split = sampling.stratified_split(cohort)
    got = {(r.label, r.split): r.n for r in split.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    assert got[(0, "test")] + got[(1, "test")] == math.ceil(0.2 * 121)
    assert abs(got[(1, "test")] - 0.2 * 23) <= 1 and abs(got[(0, "test")] - 0.2 * 98) <= 1
    again = sampling.stratified_split(cohort.repartition(7).orderBy(F.rand(3)))
    assert rows_of(split) == rows_of(again)


def test_fold_sizes_and_stability(spark):
    cohort = _cohort(spark, 23, 98)
    folds = sampling.stratified_folds(cohort)
    for label in (0, 1):
        sizes = [r[0] for r in folds.where(F.col("label") == label).groupBy("fold").count().select("count").collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert rows_of(folds) == rows_of(sampling.stratified_folds(cohort.repartition(5)))


def test_few_sellers_are_numbered_in_few_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        folds = sampling.stratified_folds(_cohort(spark, 100, 400))
        assert len(folds.inputFiles()) <= spark.sparkContext.defaultParallelism
        assert {r["count"] for r in folds.groupBy("label", "fold").count().collect()} == {20, 80}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_position_matches_global_row_number(spark):
    rng = random.Random(1)
    df = spark.createDataFrame([(f"k{i}", rng.randint(0, 20)) for i in range(500)], "k string, v int")
    order = [F.col("v").desc(), F.col("k").asc()]
    mine = with_position(df, order, "pos", partitions=6)
    ref = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert rows_of(mine.select("k", "v", "pos")) == rows_of(ref.select("k", "v", "pos"))


def test_running_total_matches_global_window(spark):
    rng = random.Random(2)
    df = spark.createDataFrame([(f"k{i:03d}", rng.randint(0, 5), rng.randint(1, 9)) for i in range(300)], "k string, g int, w int")
    order = [F.col("g").asc(), F.col("k").asc()]
    mine = with_running_total(df, order, "w", "run", partitions=5)
    ref = df.withColumn("run", F.sum("w").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    assert rows_of(mine.select("k", "g", "w", "run")) == rows_of(ref.select("k", "g", "w", "run"))


def test_nearest_neighbours_are_exact(spark):
    rng = random.Random(5)
    pts = [(f"p{i}", [float(rng.randint(0, 6)), rng.uniform(0, 3), rng.uniform(0, 100)]) for i in range(60)]
    pts.append(("dup", list(pts[0][1])))
    df = spark.createDataFrame(pts, "pid string, features array<double>")
    got = {}
    for r in sampling.nearest_neighbours(df, 5).collect():
        got.setdefault(r.pid, []).append((r.rank, r.nid))
    for pid, x in pts:
        d = sorted((math.dist(x, z), nid) for nid, z in pts if nid != pid)
        assert [nid for _, nid in sorted(got[pid])] == [nid for _, nid in d[:5]], pid


def test_neighbours_across_cells_and_among_equal_points(spark):
    rng = random.Random(11)
    pts = [(f"p{i:03d}", [rng.expovariate(1.0) ** 3 * 100, rng.uniform(0, 3), float(rng.randint(0, 1))]) for i in range(300)]
    pts += [(f"same{i}", [0.0, 0.0, 0.0]) for i in range(40)]
    df = spark.createDataFrame(pts, "pid string, features array<double>")
    got = {}
    for r in sampling.nearest_neighbours(df, 5, cell_rows=8).collect():
        got.setdefault(r.pid, []).append((r.rank, r.nid))
    for pid, x in pts:
        d = sorted((math.dist(x, z), nid) for nid, z in pts if nid != pid)
        assert [nid for _, nid in sorted(got[pid])] == [nid for _, nid in d[:5]], pid


def test_share_of_compared_pairs_falls_as_points_grow():
    shares = []
    for n in (1000, 4000, 16000):
        rng = np.random.default_rng(3)
        x = np.column_stack((rng.lognormal(8, 2, n), rng.uniform(0, 100, n), rng.uniform(0, 10, n)))
        cuts = sampling._balanced_cuts(x, int(math.log2(n / 125)))
        row, cell = sampling._cells_within(x, np.zeros(n), cuts)
        own = cell[np.argsort(row)]
        radius = np.zeros(n)
        for cell in np.unique(own):
            at = np.flatnonzero(own == cell)
            radius[at] = np.sort(np.linalg.norm(x[at, None] - x[at], axis=2), axis=1)[:, 5]
        sizes = np.bincount(own)
        shares.append(sizes[sampling._cells_within(x, radius, cuts)[1]].sum() / n**2)
    assert shares[1] < shares[0] / 2 and shares[2] < shares[1] / 2


def test_smote_balances_with_points_on_neighbour_segments(spark):
    train = _cohort(spark, 8, 30)
    out = sampling.smote_oversample(train, True)
    counts = {r.label: r.n for r in out.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert counts[0] == counts[1] == 30
    minority = {r.seller_id: np.array(r.features) for r in train.where("label = 1").collect()}
    for r in out.where("synthetic").collect():
        assert r.seller_id is None and r.label == 1
        s = np.array(r.features)
        ok = False
        for sid, x in minority.items():
            near = sorted(minority, key=lambda k: (np.linalg.norm(minority[k] - x), k))
            near = [k for k in near if k != sid][:5]
            for k in near:
                seg = minority[k] - x
                u = float(np.dot(s - x, seg) / np.dot(seg, seg))
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * seg, s, atol=1e-9):
                    ok = True
        assert ok
    assert rows_of(out) == rows_of(sampling.smote_oversample(train.repartition(3), True))
    assert sampling.smote_oversample(train, False).count() == 38


def test_smote_skips_below_two_minority_rows(spark):
    train = _cohort(spark, 1, 10)
    assert sampling.smote_oversample(train, True).count() == 11


def _tiny_tree():
    # Depth-2 tree on three features with uneven cover.
    return explain.Tree(
        left=np.array([1, 3, 5, -1, -1, -1, -1]),
        right=np.array([2, 4, 6, -1, -1, -1, -1]),
        feature=np.array([0, 1, 2, -1, -1, -1, -1]),
        threshold=np.array([0.5, 1.5, 2.5, 0, 0, 0, 0]),
        value=np.array([0.0, 0.0, 0.0, 1.0, -2.0, 3.0, 0.5]),
        cover=np.array([100.0, 60.0, 40.0, 45.0, 15.0, 10.0, 30.0]),
    )


@pytest.mark.parametrize("x", [[0.0, 0.0, 0.0], [1.0, 2.0, 3.0], [0.0, 2.0, 0.0], [1.0, 0.0, 2.0]])
def test_tree_shap_equals_brute_force(x):
    tree = _tiny_tree()
    phi = np.zeros((1, 3))
    explain.tree_shap(tree, np.array([x]), phi)
    assert np.allclose(phi[0], explain.brute_force_shap(tree, np.array(x), 3), atol=1e-12)
    assert math.isclose(phi.sum() + tree.expected_value(), explain.tree_predictions(tree, np.array([x]))[0], abs_tol=1e-12)


def test_tree_shap_repeated_feature_on_path():
    tree = explain.Tree(
        left=np.array([1, 3, -1, -1, -1]),
        right=np.array([2, 4, -1, -1, -1]),
        feature=np.array([0, 0, -1, -1, -1]),
        threshold=np.array([5.0, 2.0, 0, 0, 0]),
        value=np.array([0, 0, 4.0, 1.0, 2.0]),
        cover=np.array([10.0, 6.0, 4.0, 2.0, 4.0]),
    )
    rows = np.array([[1.0, 0.0], [3.0, 9.0], [7.0, 1.0], [5.0, 5.0], [2.0, 2.0]])
    phi = np.zeros((5, 2))
    explain.tree_shap(tree, rows, phi)
    for x, values in zip(rows, phi):
        assert np.allclose(values, explain.brute_force_shap(tree, x, 2), atol=1e-12)
        assert values[1] == 0.0


def _full_tree(depth: int, features: int, seed: int) -> explain.Tree:
    rng = np.random.default_rng(seed)
    inner, size = 2**depth - 1, 2 ** (depth + 1) - 1
    nodes = np.arange(size)
    cover = np.ones(size)
    cover[inner:] = rng.integers(1, 9, size - inner)
    for node in range(inner - 1, -1, -1):
        cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
    return explain.Tree(
        left=np.where(nodes < inner, 2 * nodes + 1, -1),
        right=np.where(nodes < inner, 2 * nodes + 2, -1),
        feature=rng.integers(0, features, size),
        threshold=rng.random(size),
        value=rng.normal(size=size),
        cover=cover,
    )


def test_tree_shap_of_a_tree_of_depth_twelve():
    tree, rows = _full_tree(12, 4, seed=5), np.random.default_rng(6).random((3, 4))
    phi = np.zeros(rows.shape)
    explain.tree_shap(tree, rows, phi)
    for x, values in zip(rows, phi):
        assert np.allclose(values, explain.brute_force_shap(tree, x, 4), atol=1e-10)


@pytest.mark.parametrize("copies", [1, 5000])
def test_tree_shap_of_a_path_with_many_features(copies):
    """Each of eleven splits asks for another feature; few rows and many take different ways to the same values."""
    depth = 11
    inner = np.arange(depth)
    leaves = np.full(depth + 1, -1)
    rng = np.random.default_rng(7)
    tree = explain.Tree(
        left=np.concatenate([depth + inner, leaves]),
        right=np.concatenate([np.append(inner[1:], 2 * depth), leaves]),
        feature=np.concatenate([inner, leaves]),
        threshold=np.full(2 * depth + 1, 0.4),
        value=rng.normal(size=2 * depth + 1),
        cover=np.concatenate([2.0 * (depth - inner) + 1, np.full(depth, 2.0), [1.0]]),
    )
    x = rng.random(depth)
    x[:8] = 0.9
    phi = np.zeros((copies, depth))
    explain.tree_shap(tree, np.tile(x, (copies, 1)), phi)
    assert np.allclose(phi, explain.brute_force_shap(tree, x, depth), atol=1e-12)


def test_shap_of_fitted_model_adds_up(spark):
    train = _cohort(spark, 20, 40, dims=4)
    fitted = training.fit_churn_model(train, training.GBTSettings(rounds=8))
    names = ["a", "b", "c", "d"]
    shap = explain.shap_values(fitted, train, names)
    scored = training.score(fitted, train).select("seller_id", F.col("margin").alias("model_margin"))
    per = shap.groupBy("seller_id").agg(
        F.sum("shap_value").alias("s"), F.first("base_value").alias("b"), F.first("margin").alias("m")
    ).join(scored, "seller_id")
    for r in per.collect():
        assert math.isclose(r.s + r.b, r.m, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.m, r.model_margin, rel_tol=1e-6, abs_tol=1e-9)


def _log_odds(nodes, x):
    """One row's sum of leaves, followed node by node."""
    total = 0.0
    for _, tree in nodes.groupby("tree"):
        rows, at = tree.set_index("node"), 1
        while not np.isnan(rows.loc[at, "threshold"]):
            at = 2 * at + (x[int(rows.loc[at, "feature"])] >= rows.loc[at, "threshold"])
        total += rows.loc[at, "leaf_value"]
    return total


def test_trees_keep_their_sums_and_scores(spark):
    train = _cohort(spark, 40, 80, dims=4)
    nodes = training.fit_churn_model(train, training.GBTSettings(rounds=12)).nodes
    by_node = nodes.set_index(["tree", "node"])
    for (tree, node), row in by_node.iterrows():
        if not np.isnan(row.threshold):
            for part in ("gradient", "hessian"):
                children = by_node.loc[(tree, 2 * node), part] + by_node.loc[(tree, 2 * node + 1), part]
                assert math.isclose(row[part], children, abs_tol=1e-9)
        elif tree:
            assert math.isclose(row.leaf_value, -0.05 * row.gradient / (row.hessian + 1), abs_tol=1e-12)
    assert nodes["node"].max() < 32 and set(nodes["tree"]) == set(range(13))
    scored = training.score(training.FittedModel(nodes), train).collect()
    assert all(math.isclose(r.margin, _log_odds(nodes, r.features), abs_tol=1e-9) for r in scored)
    assert rows_of(training.score(training.fit_churn_model(train.repartition(3), training.GBTSettings(rounds=12)), train)) == rows_of(spark.createDataFrame(scored, training.score(training.FittedModel(nodes), train).schema))


def test_score_tables_need_no_second_pass_over_the_feeds(spark, sf001, scratch):
    from sellerpulse.model.churn import ChurnModelRun
    from sellerpulse.plans.churn_run import model_scores
    from sellerpulse.sources.tables import load_tables

    t = load_tables(spark, sf001)
    run = ChurnModelRun.prepare(spark, t, scratch=scratch)
    run._folds = {f: training.FittedModel(None, prior=0.5) for f in range(sampling.FOLDS)}
    scores = model_scores(run, t)
    assert scores.count() == run.cohort.count()
    assert not [file for file in scores.inputFiles() if "seller_orders" in file or "order_returns" in file]


def test_current_sellers_are_scored_from_one_pass_over_the_orders(spark, sf001, scratch, monkeypatch):
    import datetime as dt
    from types import SimpleNamespace

    from sellerpulse.operators import features
    from sellerpulse.plans.churn_run import score_sellers
    from sellerpulse.sources.tables import load_tables

    passes, activity = [], features.order_activity
    monkeypatch.setattr(features, "order_activity", lambda *given: passes.append(given) or activity(*given))
    run = SimpleNamespace(cohort_model=lambda: training.FittedModel(None, prior=1.0))
    assert not score_sellers(spark, load_tables(spark, sf001), run, dt.date(2024, 3, 31), scratch).isEmpty()
    assert len(passes) == 1


def test_a_fit_makes_its_training_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(label):
        made.add(1)
        return label

    rows = _cohort(spark, 40, 60).withColumn("label", F.udf(counted, "int").asNondeterministic()("label"))
    assert training.fit_churn_model(rows, training.GBTSettings(rounds=3)).n_rows == 100
    assert made.value == 100


def test_auc_hand_case_and_brute_force(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, churn_probability double")
    assert exact_auc(df, "label", "churn_probability").first().auc == 0.875
    one = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, churn_probability double")
    assert exact_auc(one, "label", "churn_probability").first().auc is None
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = exact_auc(spark.createDataFrame(rows, "label int, churn_probability double"), "label", "churn_probability")
    assert math.isclose(got.first().auc, brute, rel_tol=1e-12)


def test_class_balance_threshold(spark):
    for pos, neg, expected in [(10, 30, False), (10, 31, True)]:
        df = spark.createDataFrame([(1,)] * pos + [(0,)] * neg, "label int")
        assert E.class_balance(df).first().use_oversampling is expected


def test_tiers_use_rounded_probability_and_actions_unrounded_rate(spark):
    probs = [0.3999, 0.4, 0.7, 0.70004, 0.7001]
    inputs = spark.createDataFrame(
        [
            (f"S{i}", "F", Decimal("1.00"), 1, 0, 1, 19.96, 0.0, 60.0)
            for i in range(len(probs))
        ],
        "seller_id string, category string, g30 decimal(28,2), orders_30d long, ret_cnt long, orders_90d long, "
        "return_rate double, gmv_trend_slope double, price_above_competitor_pct double",
    )
    p = spark.createDataFrame([(f"S{i}", v) for i, v in enumerate(probs)], "seller_id string, churn_probability double")
    out = {r.seller_id: r for r in R.score_table(inputs, p).collect()}
    assert [out[f"S{i}"].risk_tier for i in range(5)] == ["Low", "Medium", "Medium", "Medium", "High"]
    assert out["S4"].recommended_action == "Pricing strategy review"


def test_probability_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.04,), (0.0399,), (1.0,)], "p double")
    assert [r[0] for r in df.select(D.probability_bin(F.col("p"))).collect()] == [1, 2, 1, 25]


def test_single_class_fold_scores_with_prior(spark):
    train = spark.createDataFrame([("a", 0, [1.0]), ("b", 0, [2.0])], "seller_id string, label int, features array<double>")
    fitted = training.fit_churn_model(train)
    assert fitted.nodes is None and fitted.prior == 0.0
    scored = training.score(fitted, train).select("churn_probability").collect()
    assert [r[0] for r in scored] == [0.0, 0.0]


def test_model_store_round_trip(spark, scratch):
    from sellerpulse.model import churn

    train = _cohort(spark, 10, 20, dims=3)
    fitted = training.fit_churn_model(train, training.GBTSettings(rounds=5))
    churn.save_fitted(spark, fitted, f"{scratch}/m")
    loaded = churn.load_fitted(spark, f"{scratch}/m")
    a = rows_of(training.score(fitted, train).select("seller_id", "churn_probability"))
    b = rows_of(training.score(loaded, train).select("seller_id", "churn_probability"))
    assert a == b
    assert churn.load_fitted(spark, f"{scratch}/nothing-here") is None
    prior = training.fit_churn_model(train.where("label = 1"))
    churn.save_fitted(spark, prior, f"{scratch}/p")
    assert churn.load_fitted(spark, f"{scratch}/p").prior == 1.0


def test_model_run_laws(spark, sf01, scratch):
    """A short model run over the test tables keeps the laws of the full one."""
    from sellerpulse.model.churn import ChurnModelRun
    from sellerpulse.sources.tables import load_tables

    t = load_tables(spark, sf01)
    run = ChurnModelRun.prepare(spark, t, settings=training.GBTSettings(rounds=5), scratch=f"{scratch}/run")
    run.store = None
    run.fit_all()
    cohort_n = run.cohort.count()
    oof = run.out_of_fold()
    assert oof.count() == cohort_n == oof.select("seller_id").distinct().count()
    folds = {r.seller_id: r.fold for r in run.folds.collect()}
    assert all(folds[r.seller_id] == r.fold for r in oof.collect())
    assert all(0.0 <= r.churn_probability <= 1.0 for r in oof.collect())
    ev = run.evaluation().collect()
    assert len(ev) == 8 and all(0.0 <= r.value <= 1.0 for r in ev)
    test_ids = {r.seller_id for r in run.split.where("split = 'test'").collect()}
    preds = run.holdout_predictions().collect()
    assert {r.seller_id for r in preds} == test_ids
    shap = run.shap_values()
    per = shap.groupBy("seller_id").agg(F.sum("shap_value").alias("s"), F.first("base_value").alias("b"),
                                        F.first("margin").alias("m")).collect()
    assert {r.seller_id for r in per} == test_ids
    assert all(math.isclose(r.s + r.b, r.m, rel_tol=1e-6, abs_tol=1e-9) for r in per)
    summary = run.model_summary().collect()
    assert len(summary) == len(run.feature_names)
    assert math.isclose(sum(r.importance for r in summary), 1.0, rel_tol=1e-6)


def test_scores_reach_the_dashboard_and_follow_the_tables(spark, sf01, scratch, monkeypatch):
    """Short fits: score tables of the cohort and of today's sellers, the views on them, and a changed delivery."""
    from sellerpulse import jobs
    from sellerpulse.model.churn import ChurnModelRun
    from sellerpulse.sources import schemas
    from sellerpulse.sources.tables import load_tables

    prepare = ChurnModelRun.prepare
    monkeypatch.setattr(ChurnModelRun, "prepare", lambda s, t: prepare(s, t, settings=training.GBTSettings(rounds=8)))
    base = f"{scratch}/tables"
    for name in schemas.TABLE_SCHEMAS:
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    scores = {r.seller_id: r for r in jobs.model_risk_scores(spark, base).collect()}
    stand_in = {r.seller_id: r for r in jobs.seller_risk_scores(spark, base).collect()}
    assert set(scores) == set(stand_in)
    assert all(scores[k][:5] == stand_in[k][:5] for k in scores)

    figures = {(r.view, r.item, r.series): r.value for r in jobs.portfolio_views_on_model_scores(spark, base).collect()}
    assert {k[1]: v for k, v in figures.items() if k[0] == "model_risk_scores"} == {k: r.churn_probability for k, r in scores.items()}
    assert figures["portfolio_kpis", "sellers", ""] == len(scores)
    for tier in ("High", "Medium", "Low"):
        assert figures["tier_distribution", tier, ""] == sum(r.risk_tier == tier for r in scores.values())
    watched = sorted((r for r in scores.values() if r.risk_tier != "Low"), key=lambda r: (-r.churn_probability, r.seller_id))
    for place, r in enumerate(watched, 1):
        assert figures["watchlist", str(place), r.seller_id] == r.churn_probability

    current = jobs.score_current_sellers(spark, base)
    active = {r.seller_id: r.is_active for r in load_tables(spark, base).sellers.collect()}
    labelled = current.select("churn_probability", F.col("seller_id").isin([k for k, v in active.items() if v == 0]).cast("int").alias("churned"))
    assert exact_auc(labelled, "churned", "churn_probability").first()[0] >= 0.75

    gone = sorted(scores)[0]
    spark.read.parquet(f"{sf01}/sellers.parquet").where(F.col("seller_id") != gone).write.mode("overwrite").parquet(f"{base}/sellers.parquet")
    assert {r.seller_id for r in jobs.churn_model_run(spark, base).collect()} == set(scores) - {gone}
    drivers = jobs.churn_drivers(spark, base).collect()
    assert sorted(r["rank"] for r in drivers) == list(range(1, len(drivers) + 1))
