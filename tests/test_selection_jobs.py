"""Feature selection and single-model jobs on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from agripanel.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_top_features_have_the_highest_inflation(spark, folder):
    scores = {r["feature"]: float("inf") if r["vif"] is None else r["vif"] for r in jobs.vif_scores(spark, folder).collect()}
    top = jobs.top_vif_features(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["feature"] for r in top] == sorted(scores, key=lambda f: (-scores[f], f))[:10]


def test_selection_follows_importance_and_feeds_the_scaled_table(spark, folder):
    ranked = jobs.forest_importance(spark, folder).orderBy("rank").collect()
    values = [r["importance"] for r in ranked]
    assert values == sorted(values, reverse=True) and sum(values) == pytest.approx(1)
    chosen = {r["feature"] for r in jobs.select_features(spark, folder).collect()}
    assert chosen == {r["feature"] for r in ranked if r["importance"] >= 0.0025 or r["rank"] <= 15}
    scaled = jobs.engineer_features(spark, folder)
    assert scaled.columns == ["market", "month", "price", *[f"{c}_scaled" for c in sorted(chosen)]]
    means = scaled.where("month < '2023-01-01'").agg(*[F.avg(c) for c in scaled.columns[3:]]).first()
    assert all(abs(m) < 1e-6 for m in means)
    held = jobs.forest_holdout(spark, folder).first()
    assert held["n_train"] == 2 * 18 * held["n_test"] // 24 and 0 < held["rmse"] < 1


@pytest.mark.parametrize("model", ["arimax", "boosted", "mlp", "huber"])
def test_each_model_alone_forecasts_the_holdout_year(spark, folder, model):
    rows = getattr(jobs, f"forecast_{model}")(spark, folder).collect()
    markets = {r["market"] for r in jobs.time_split(spark, folder).where("eligible").collect()}
    assert len(rows) == 12 * len(markets) and {r["market"] for r in rows} == markets
    assert all(r["error"] == pytest.approx(r["prediction"] - r["actual"]) for r in rows)
