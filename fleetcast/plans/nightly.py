"""The nightly run: take in what arrived, retrain, forecast the whole fleet."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES
from fleetcast.operators import model as mdl
from fleetcast.plans.refresh import refresh_training_matrix, refreshed_matrix
from fleetcast.sources.files import load_model, save_model
from fleetcast.sources.store import read_marker, write_marker
from fleetcast.workspace import work_dir


def _marker(spark: SparkSession, tables_dir: str) -> str:
    return work_dir(spark, tables_dir, "nightly_tree", "_complete")


def train_on_refreshed_matrix(spark: SparkSession, tables_dir: str) -> None:
    """Train on the matrix of the last refresh and save the tree; without usable rows there is none."""
    rows = mdl.assign_part(mdl.usable(refreshed_matrix(spark, tables_dir))).where("part = 'train'")
    tree, path = mdl.fit_tree(rows), None
    if tree is not None:
        path = work_dir(spark, tables_dir, "nightly_tree", uuid.uuid4().hex)
        save_model(tree, path)
    write_marker(spark, _marker(spark, tables_dir), path=path)


def forecast_latest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each aircraft on its latest day without a missing feature, with the last nightly tree."""
    row = F.max(F.struct("day", *FEATURES)).alias("row")
    latest = refreshed_matrix(spark, tables_dir).where(mdl.all_features()).groupBy("aircraft_id").agg(row).select("aircraft_id", "row.*")
    return mdl.predict_classes(load_model(read_marker(spark, _marker(spark, tables_dir))["path"]), latest, F.lit(True))


def nightly_fleet_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Refresh the matrix up to ``cutoff``, retrain, and forecast every aircraft.

    Each of the three stages saves its output and can also be run alone.
    """
    refresh_training_matrix(spark, tables_dir, cutoff)
    train_on_refreshed_matrix(spark, tables_dir)
    return forecast_latest_days(spark, tables_dir)
