"""Tests for exporting models for use with plain Spark and promoting retrained models."""

from datetime import datetime

import pytest
from shelfrank.plans.exports import export_model
from shelfrank.plans.promotion import retrain_and_promote
from shelfrank.queries import serving
from tests.support import CHANGES_DDL, store

CUT_OFF = datetime(2024, 3, 18)


def test_retrained_model_outperforms_served_model(spark, small_dir):
    result = serving.retrain_and_promote(spark, small_dir).first()
    assert result.promoted and result.candidate_rmse < 0.9 * result.served_rmse
