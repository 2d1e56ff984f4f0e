"""Blended forecasts: weights against a grid search, and independence of the test days."""

from __future__ import annotations

import os

import numpy as np

from folders import data_root
from shelfcast.plans import common, forecasts

GRID = np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)]) / 100
WEIGHTS = ["weight_boosting", "weight_seasonal", "weight_sequence"]


def test_blend_of_stored_forecasts(spark):
    base = os.path.join(data_root(), "sf0.01")
    rows = forecasts.blend_forecasts(spark, base).toPandas()
    stored = common.forecasts(spark, base).dropna(subset=["actual_sales", "predicted_sales"]).toPandas()
    wide = stored.pivot(index=["item_id", "store_id", "date"], columns="model", values="predicted_sales").dropna()
    rows = rows.set_index(["item_id", "store_id", "date"]).sort_index()
    assert len(rows) == len(wide) and rows.index.isin(wide.index).all()
    wide = wide.loc[rows.index, ["boosting", "seasonal", "sequence"]].to_numpy()
    assert np.allclose((wide * rows[WEIGHTS].to_numpy()).sum(axis=1), rows.predicted_sales)
    for store, part in rows.assign(at=range(len(rows))).groupby("store_id"):
        fit = part[part.split == "fit"]
        assert len(part[WEIGHTS].drop_duplicates()) == 1
        if len(fit):
            errors = wide[fit["at"]] - fit.actual_sales.to_numpy()[:, None]
            best = ((errors @ GRID.T) ** 2).mean(axis=0).min()
            assert ((errors @ fit[WEIGHTS].to_numpy()[0]) ** 2).mean() <= best * 1.001 + 1e-6, store
    assert (rows.split == "test").sum() > 0
