"""Tree Shapley attributions of the boosted-tree churn score.

Values are those of path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018),
computed leaf by leaf for a whole batch of rows: for each tree, the expectation of the tree given a subset of features
follows the known features and weights the other branches by the hessian that
reached each node in training. Values are in log-odds, the sum of all trees.

The size of the trees is fixed by the number of rounds and the depth, not by the
data, so they are broadcast; the sellers to explain are processed per Arrow batch
with ``mapInPandas``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import session
from sellerpulse.functions.ranking import small_position
from sellerpulse.model.boosting import DAMPING
from sellerpulse.model.training import FittedModel


@dataclass
class Tree:
    """One regression tree as node arrays; ``left[j] < 0`` marks a leaf."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float = 1.0

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])


def trees_of(nodes: pd.DataFrame) -> list[Tree]:
    """The trees of a fitted model, from rows of ``boosting.NODES``."""
    trees = []
    for _, tree in nodes.groupby("tree"):
        size = int(tree["node"].max()) + 1
        at = np.searchsorted(tree["node"], tree["node"])
        place = np.zeros(size, np.int64)
        place[tree["node"]] = at
        inner = tree["feature"].notna().to_numpy()
        children = np.where(inner, 2 * tree["node"], 0)
        trees.append(
            Tree(
                left=np.where(inner, place[children], -1),
                right=np.where(inner, place[children + inner], -1),
                feature=tree["feature"].astype(float).fillna(-1).to_numpy(np.int64),
                # Rows below a threshold go left; the trees here send those up to it left.
                threshold=np.nextafter(tree["threshold"].fillna(0).to_numpy(float), -np.inf),
                value=tree["leaf_value"].fillna(0).to_numpy(float),
                cover=tree["hessian"].astype(float).fillna(1).to_numpy(),
            )
        )
    return trees


def split_gains(nodes: pd.DataFrame, features: int) -> np.ndarray:
    """What the splits of a model gained in all, by feature number."""
    worth = nodes["gradient"] ** 2 / (nodes["hessian"] + DAMPING)
    by_node = pd.Series(worth.to_numpy(), index=pd.MultiIndex.from_frame(nodes[["tree", "node"]]))
    inner = nodes[nodes["feature"].notna()]
    find = lambda node: by_node.loc[list(zip(inner["tree"], node))].to_numpy()
    gained = find(2 * inner["node"]) + find(2 * inner["node"] + 1) - find(inner["node"])
    return np.bincount(inner["feature"].astype(int), gained, features)


def prior_log_odds(fitted: FittedModel) -> float:
    """Log-odds of a model that only knows one class, kept finite."""
    p = min(max(float(fitted.prior), 1e-12), 1 - 1e-12)
    return math.log(p / (1 - p))


def _leaf_shares(passes: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf worth 1, for rows that pass (True) or fail its features.

    A set of known features pays 1 or 0 for each feature in it and ``share`` for each
    other one. A feature's Shapley value is its own difference times the mean payoff of
    the others when each is known with probability p, over all p from 0 to 1. That
    payoff is a polynomial in p, so a few Gauss points give its mean exactly, and the
    work grows with the square of the path's length.
    """
    points, weights = np.polynomial.legendre.leggauss((len(share) + 1) // 2)
    mean = np.zeros(passes.shape)
    for p, weight in zip((points + 1) / 2, weights / 2):
        paid = passes * p + share * (1 - p)
        others = np.ones(passes.shape)
        others[:, 1:] = np.cumprod(paid[:, :-1], axis=1)
        others[:, :-1] *= np.cumprod(paid[:, :0:-1], axis=1)[:, ::-1]
        mean += weight * others
    return (passes - share) * mean


def _leaf_paths(tree: Tree) -> Iterator[tuple[int, dict[int, tuple[float, float, float]]]]:
    """Every leaf with the features that its path asks for: value above, value up to, and share of the cover that passes."""
    open_nodes = [(0, {})]
    while open_nodes:
        node, asked = open_nodes.pop()
        if tree.left[node] < 0:
            yield node, asked
            continue
        feature, limit = int(tree.feature[node]), float(tree.threshold[node])
        above, up_to, share = asked.get(feature, (-math.inf, math.inf, 1.0))
        for child, bounds in ((tree.left[node], (above, min(up_to, limit))), (tree.right[node], (max(above, limit), up_to))):
            passed = share * tree.cover[child] / tree.cover[node]
            open_nodes.append((int(child), {**asked, feature: (*bounds, passed)}))


def tree_shap(tree: Tree, rows: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add ``scale`` times the tree's Shapley values for all ``rows`` to ``phi`` (both: row by feature).

    A leaf pays its value times, for each feature on its path, whether the row
    passes (feature known) or the share of the cover that does (unknown). The
    Shapley values of that small game depend only on which features pass. On short
    paths they are tabled for every case and looked up; where a path has more cases
    than there are rows, each row is worked out by itself.
    """
    for leaf, asked in _leaf_paths(tree):
        if not asked or tree.value[leaf] == 0:
            continue
        count = len(asked)
        features = np.array(list(asked))
        above, up_to, share = np.array(list(asked.values())).T
        values = rows[:, features]
        passes = (values > above) & (values <= up_to)
        if 1 << count <= len(rows):
            cases = np.arange(1 << count)[:, None] >> np.arange(count) & 1
            shares = _leaf_shares(cases, share)[passes @ (1 << np.arange(count))]
        else:
            shares = _leaf_shares(passes, share)
        phi[:, features] += scale * tree.value[leaf] * shares


def tree_predictions(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The tree's value for every row."""
    node = np.zeros(len(rows), np.int64)
    while (inner := np.flatnonzero(tree.left[node] >= 0)).size:
        at = node[inner]
        node[inner] = np.where(rows[inner, tree.feature[at]] <= tree.threshold[at], tree.left[at], tree.right[at])
    return tree.value[node]


def ensemble_shap(trees: Sequence[Tree], rows: np.ndarray, log_odds_scale: float = 1.0) -> tuple[np.ndarray, float, np.ndarray]:
    """Shapley values (row by feature), base value and margins of the weighted ensemble, in log-odds."""
    phi = np.zeros(rows.shape)
    margin = np.zeros(len(rows))
    for t in trees:
        tree_shap(t, rows, phi, log_odds_scale * t.weight)
        margin += log_odds_scale * t.weight * tree_predictions(t, rows)
    return phi, log_odds_scale * sum(t.weight * t.expected_value() for t in trees), margin


def brute_force_shap(tree: Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Exact Shapley values of one tree by enumerating feature subsets (for small checks)."""

    def cond_expect(j: int, known: frozenset) -> float:
        if tree.left[j] < 0:
            return float(tree.value[j])
        f = int(tree.feature[j])
        if f in known:
            nxt = tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j]
            return cond_expect(int(nxt), known)
        lc, rc = int(tree.left[j]), int(tree.right[j])
        return (tree.cover[lc] * cond_expect(lc, known) + tree.cover[rc] * cond_expect(rc, known)) / tree.cover[j]

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [f for f in feats if f != i]
        for size in range(len(others) + 1):
            w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
            for subset in itertools.combinations(others, size):
                s = frozenset(subset)
                phi[i] += w * (cond_expect(0, s | {i}) - cond_expect(0, s))
    return phi


def shap_values(fitted: FittedModel, rows: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Per row of ``rows`` (``seller_id, features``) and feature: ``shap_value, base_value, margin``.

    A prior-only model has no trees: every value is 0 and base value and margin
    are the prior's log-odds.
    """
    names = list(feature_names)
    schema = "seller_id string, feature string, shap_value double, base_value double, margin double"
    if fitted.nodes is None:
        logit = F.lit(prior_log_odds(fitted))
        every = F.explode(F.array(*[F.lit(n) for n in names])).alias("feature")
        return rows.select("seller_id", every, F.lit(0.0).alias("shap_value"), logit.alias("base_value"), logit.alias("margin"))
    session.ship_package(rows.sparkSession)
    trees = rows.sparkSession.sparkContext.broadcast(trees_of(fitted.nodes))

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = np.array(pdf["features"].tolist(), dtype=float).reshape(len(pdf), len(names))
            phi, base, margin = ensemble_shap(trees.value, values)
            yield pd.DataFrame(
                {
                    "seller_id": np.repeat(pdf["seller_id"].to_numpy(), len(names)),
                    "feature": np.tile(names, len(pdf)),
                    "shap_value": phi.ravel(),
                    "base_value": base,
                    "margin": np.repeat(margin, len(names)),
                }
            )

    return rows.select("seller_id", "features").mapInPandas(explain_batches, schema)


def churn_drivers(shap: DataFrame) -> DataFrame:
    """Features ranked by mean absolute attribution, largest first, ties by feature name."""
    means = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    # One row per model feature: a bounded table.
    order = [F.col("mean_abs_shap").desc(), F.col("feature").asc()]
    return means.select("feature", "mean_abs_shap", small_position(order).cast("int").alias("rank"))
