"""Jobs that fit the learned models and return their held-out outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windward.config import run_dir
from windward.operators import models, routes, sheets
from windward.sources.tables import read_table


def dtf_progress_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on all but the latest fifth of keys; save the model; return test forecasts."""
    model, pred, metrics = models.fit_dtf_progress(read_table(spark, root, "silver_reports"))
    models.save_model(model, metrics, run_dir(spark, "dtf-progress-model"))
    return pred


def eta_model(spark: SparkSession, root: str) -> DataFrame:
    arrivals = sheets.arrival_table_rows(read_table(spark, root, "sheet_rows"))
    model, estimates, metrics = models.fit_eta(read_table(spark, root, "silver_reports"), arrivals)
    models.save_model(model, metrics, run_dir(spark, "eta-model"))
    return estimates


def retirement_risk_model(spark: SparkSession, root: str) -> DataFrame:
    retired = sheets.retirements(read_table(spark, root, "sheet_rows"))
    model, scores, auc = models.fit_retirement_risk(read_table(spark, root, "silver_reports"), retired)
    models.save_model(model, {"auc": float("nan") if auc is None else auc}, run_dir(spark, "retirement-risk-model"))
    return scores


def speed_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    return models.speed_anomalies(read_table(spark, root, "silver_reports"))


def route_clusters(spark: SparkSession, root: str) -> DataFrame:
    return routes.route_clusters(read_table(spark, root, "silver_reports"))
