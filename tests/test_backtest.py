"""Features at many cutoffs and the replay of the churn model at past month ends."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import rows_of
from sellerpulse.model import backtest
from sellerpulse.operators.feature_history import feature_matrices
from sellerpulse.operators.features import feature_matrix
from sellerpulse.sources.tables import load_tables


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_each_cutoff_equals_its_own_run(spark, request, which):
    t = load_tables(spark, request.getfixturevalue(which))
    cutoffs = [dt.date(2023, 10, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 5, 15)]
    every = feature_matrices(t.sellers, t.orders, t.returns, t.listings, cutoffs)
    found = rows_of(every)
    for cutoff in cutoffs:
        own = rows_of(feature_matrix(t.sellers, t.orders, t.returns, t.listings, cutoff))
        assert [row[1:] for row in found if row[0] == cutoff] == own


def test_models_learn_from_other_sellers_and_no_later_cutoff(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    rows = [(day, f"s{i}", i % 5, int(i == 7), [float(i)]) for day in days for i in range(20)]
    cohorts = spark.createDataFrame(rows, "cutoff date, seller_id string, fold int, label int, features array<double>")
    sets = backtest.training_sets(cohorts, days).collect()
    assert not [r for r in sets if int(r.features[0]) % 5 == r.model_fold]
    first = [r for r in sets if r.model_cutoff == days[0] and r.model_fold == 0]
    assert len(first) == 15 + 15 and sum(r.label for r in first) == 15
    assert len([r for r in sets if r.model_cutoff == days[1] and r.model_fold == 2]) == 32
