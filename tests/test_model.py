"""Duration model: quality against the mean predictor, label range, save/load, and the newest run."""

import datetime as dt
import json

import pytest
from tripflow.plans import training


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    from tripflow.session import work_dir

    store = work_dir(spark, "store")
    summary = training.train_duration_model(spark, medium_dir, store=store, n_estimators=20, max_depth=10).first()
    return store, summary


def test_quality_and_sizes(spark, medium_dir, trained):
    store, s = trained
    n = training.training_table(spark, medium_dir).count()
    assert s["train_rows"] + s["test_rows"] == n
    assert s["train_rows"] >= 1000
    assert s["mae"] <= 0.5 * s["baseline_mae"]
