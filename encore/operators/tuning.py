"""Reading the tuning-trial log: winners per sweep and metric, and the alpha-by-config table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.trials import distinct_trials

# metric name, model whose sweeps report it, and whether a higher value wins
METRICS = (("map", "implicit", True), ("precision_at_k", "implicit", True), ("rmse", "explicit", False))


def best_config(trials: DataFrame) -> DataFrame:
    """Winning trial per (sweep_id, metric); ties to smaller grid_position, earlier start, smaller id."""
    ok = distinct_trials(trials).where(F.col("status") == F.lit("ok"))
    long = None
    for metric, model, higher in METRICS:
        part = ok.where(F.col("model") == F.lit(model)).select(
            "sweep_id", F.lit(metric).alias("metric"), "trial_id", "grid_position", "rank", "reg_param", "alpha",
            "started_at", F.col(metric).cast("double").alias("value"),
            (-F.col(metric) if higher else F.col(metric)).cast("double").alias("_key"),
        )
        long = part if long is None else long.unionByName(part)
    eligible = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    w = Window.partitionBy("sweep_id", "metric").orderBy("_key", "grid_position", "started_at", "trial_id")
    return (
        eligible.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("sweep_id", "metric", "trial_id", "grid_position", "rank", "reg_param", "alpha", "value")
    )


def tuning_report(trials: DataFrame, alphas: tuple[float, ...] = (1.0, 5.0, 10.0)) -> DataFrame:
    """Per (rank, reg_param) of ok implicit trials: mean map and precision at each alpha, and trials."""
    ok = distinct_trials(trials).where((F.col("status") == F.lit("ok")) & (F.col("model") == F.lit("implicit")))
    aggs = []
    for a in alphas:
        aggs.append(F.avg(F.when(F.col("alpha") == F.lit(a), F.col("map"))).alias(f"map_alpha_{a:g}"))
    for a in alphas:
        aggs.append(F.avg(F.when(F.col("alpha") == F.lit(a), F.col("precision_at_k"))).alias(f"precision_alpha_{a:g}"))
    aggs.append(F.count_distinct("trial_id").alias("n_trials"))
    return ok.groupBy("rank", "reg_param").agg(*aggs)
