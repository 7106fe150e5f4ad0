"""The scheduled end-to-end cycle.

Collect the landed runs into a new base-table snapshot, refresh the marts
from that snapshot, retrain the star model on it, and rebuild the growth
ranking with the new model. Every step reads what the previous one
published, never the tables it is writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemetrics.operators import ml
from forgemetrics.plans import collect, refresh, training
from forgemetrics.sources.snapshots import remove_scratch


def daily_cycle(spark: SparkSession, pages: DataFrame, stored: dict[str, DataFrame],
                store: str, warehouse: str, model_root: str, as_of) -> DataFrame:
    """Run one cycle; returns the growth ranking built from the new snapshot."""
    scratch = []
    tables, rejected = collect.collect_runs(pages, stored, scratch)
    collect.publish_collection(spark, store, tables, rejected)
    remove_scratch(spark, scratch)
    snapshot = collect.read_store(spark, store)
    refresh.refresh_marts(spark, snapshot, warehouse, as_of)
    _, model = training.train_star_model(
        spark, snapshot["repositories"], snapshot["contributors"], snapshot["commits"],
        f"{model_root}/model", f"{model_root}/runs")
    if model is None:
        return spark.createDataFrame([], "position int, repo_id bigint, name string, "
                                         "current_stars int, predicted_stars double")
    saved = training.load_model(f"{model_root}/model")
    return ml.top_growth(lambda f: ml.score(saved, f), snapshot["repositories"],
                         snapshot["contributors"], snapshot["commits"])
