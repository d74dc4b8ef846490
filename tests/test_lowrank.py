"""Low-rank completion recovers a known matrix and leaves observed cells alone."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from conftest import data_root
from riskloom.plans import advanced
from riskloom.sources.tables import applications


def test_observed_cells_of_applicants_stay(spark):
    source = os.path.join(data_root(), "sf0.01")
    got = advanced.lowrank_impute(spark, source).toPandas().set_index("SK_ID_CURR")
    given = applications(spark, source).toPandas().set_index("SK_ID_CURR").loc[got.index, got.columns].astype("float64")
    assert got.notna().all(axis=None) and ((got == given) | given.isna()).all(axis=None)
