"""Training the star models, recording runs and loading a chosen version.

A registry is a folder with the saved models and one run log. Each run takes
the next version number, whatever else trains at the same time, and its model and log
record carry that number.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgemetrics.operators import ml, next_month
from forgemetrics.sources.snapshots import materialize, remove_scratch

RUNS_SCHEMA = T.StructType([
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("features", T.StringType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("version", T.IntegerType()),
])


class UnknownVersion(LookupError):
    """The run log has no record of the version asked for."""


def record_run(spark: SparkSession, model: PipelineModel, metrics: dict, model_path: str,
               runs_path: str, num_trees: int = 100, features: list[str] = ml.FEATURES,
               version: int | None = None) -> DataFrame:
    """Save the model and append one run record; earlier records are kept."""
    model.write().save(model_path)
    row = [(int(num_trees), ",".join(features), metrics.get("mae"), metrics.get("r2"),
            model_path, version)]
    spark.createDataFrame(row, RUNS_SCHEMA).write.mode("append").parquet(runs_path)
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path)


def load_model(path: str) -> PipelineModel:
    """Load a saved star model."""
    return PipelineModel.load(path)


_READY = "_MODEL_READY"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def registry_for(spark: SparkSession, root: str, inputs: list[str]) -> str:
    """A model registry folder for one set of input tables.

    The key hashes path, size and modification time of each input's files, so models
    trained on other data (or an older version of these files) never match.
    """
    import hashlib
    parts = []
    for path in inputs:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    key = hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{key}"


def next_version(spark: SparkSession, registry: str) -> int:
    """Take the next version number of a registry.

    Creating the number's file fails if another run has just done so; this one
    then goes on to the next number.
    """
    fs, folder = _fs(spark, f"{registry}/versions")
    taken = [int(s.getPath().getName()) for s in fs.listStatus(folder)] if fs.exists(folder) else []
    version = max(taken, default=0) + 1
    while True:
        number = _fs(spark, f"{registry}/versions/{version}")[1]
        try:
            fs.create(number, False).close()
            return version
        except Py4JJavaError:
            if not fs.exists(number):
                raise
            version += 1


def model_path(registry: str, version: int) -> str:
    """Where a registry keeps the model of a version."""
    return f"{registry}/models/{version:012d}"


def run_log(spark: SparkSession, registry: str) -> DataFrame:
    """Every recorded run of a registry."""
    fs, folder = _fs(spark, f"{registry}/runs")
    if not fs.exists(folder):
        return spark.createDataFrame([], RUNS_SCHEMA)
    return spark.read.schema(RUNS_SCHEMA).parquet(f"{registry}/runs")


def load_version(spark: SparkSession, registry: str, version: int | None = None) -> tuple[int, PipelineModel]:
    """The model of a version, or of the newest one, as the run log names it."""
    runs = run_log(spark, registry).where(F.col("version").isNotNull())
    if version is not None:
        runs = runs.where(F.col("version") == version)
    run = runs.orderBy(F.desc("version")).first()
    if run is None:
        raise UnknownVersion(f"{registry} has no run {'at all' if version is None else version}")
    return run.version, load_model(run.model_path)


def mark_ready(spark: SparkSession, model_path: str) -> None:
    """Mark a saved model complete; scoring jobs only load complete models."""
    fs, p = _fs(spark, f"{model_path}/{_READY}")
    fs.create(p, False).close()


def latest_model_path(spark: SparkSession, registry: str) -> str | None:
    """The newest complete model of a registry, or None."""
    fs, p = _fs(spark, f"{registry}/models")
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True)
    for name in names:
        ready, marker = _fs(spark, f"{registry}/models/{name}/{_READY}")
        if ready.exists(marker):
            return f"{registry}/models/{name}"
    return None


def train_star_model(spark: SparkSession, repos: DataFrame, contributors: DataFrame,
                     commits: DataFrame, model_path: str, runs_path: str,
                     num_trees: int = 100, seed: int = 42, version: int | None = None):
    """Build features, hold out a fixed fifth, fit, evaluate, save and record.

    Returns ``(summary, model)``: one row of n_train, n_test, num_trees, mae
    and r2, and the fitted model (None, with nothing recorded, when there is
    no training row). The training set is written once: fitting scans it
    many times.
    """
    scratch = []
    data = materialize(ml.split_train_test(ml.training_set(repos, contributors, commits)),
                       scratch=scratch)
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    model = ml.train_growth_model(train, num_trees=num_trees, seed=seed)
    counts = data.agg(F.count(F.when(~F.col("held_out"), True)).alias("n_train"),
                      F.count(F.when(F.col("held_out"), True)).alias("n_test")).first()
    metrics = {"mae": None, "r2": None}
    if model is not None:
        metrics = ml.evaluate(model.transform(test.select(
            "repo_id", *[F.col(c).cast("double").alias(c) for c in ml.FEATURES], "label"))
        ).first().asDict()
        record_run(spark, model, metrics, model_path, runs_path, num_trees, version=version)
        mark_ready(spark, model_path)
    remove_scratch(spark, scratch)
    summary = spark.createDataFrame(
        [(counts.n_train, counts.n_test, int(num_trees), metrics["mae"], metrics["r2"])],
        "n_train bigint, n_test bigint, num_trees int, mae double, r2 double")
    return summary, model


def train_and_score(repos: DataFrame, contributors: DataFrame, commits: DataFrame,
                    num_trees: int = 100, seed: int = 42) -> DataFrame:
    """Fit on the training rows and score every training-set row."""
    data, scratch = ml.split_train_test(ml.training_set(repos, contributors, commits)), []
    train = materialize(data.where(~F.col("held_out")), scratch=scratch)
    model = ml.train_growth_model(train, num_trees=num_trees, seed=seed)
    remove_scratch(train.sparkSession, scratch)
    if model is None:
        return data.select("repo_id", "held_out", "label",
                           F.lit(None).cast("double").alias("prediction")).limit(0)
    scored = model.transform(data.select(
        "repo_id", "held_out", "label", *[F.col(c).cast("double").alias(c) for c in ml.FEATURES]))
    return scored.select("repo_id", "held_out", "label", "prediction")


def train_version(spark: SparkSession, registry: str, repos: DataFrame, contributors: DataFrame,
                  commits: DataFrame, seed: int = 42):
    """Train the star model as the next version of a registry; as ``train_star_model``."""
    version = next_version(spark, registry)
    return train_star_model(spark, repos, contributors, commits, model_path(registry, version),
                            f"{registry}/runs", seed=seed, version=version)


def compare_versions(spark: SparkSession, registry: str, repos: DataFrame, contributors: DataFrame,
                     commits: DataFrame, chosen: int) -> DataFrame:
    """Every repository's expected stars by a chosen version and by the newest.

    Both models are the ones that the run log names. A version that isn't in
    the log raises ``UnknownVersion``.
    """
    features = ml.repository_features(repos, contributors, commits)
    rows = features.select("repo_id", F.col("stars").alias("current_stars"), *(F.col(c) for c in ml.FEATURES))
    kept = ["repo_id", "current_stars"]
    for name, wanted in (("chosen", chosen), ("newest", None)):
        version, model = load_version(spark, registry, wanted)
        rows = ml.score(model, rows).withColumns({
            f"{name}_version": F.lit(version), f"{name}_stars": F.round("prediction", 2)}).drop("prediction")
        kept += [f"{name}_version", f"{name}_stars"]
    return rows.select(*kept)


def train_next_month_model(spark: SparkSession, history: DataFrame, contributors: DataFrame,
                           commits: DataFrame, registry: str, test_month: str,
                           num_trees: int = 100, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Learn next month's stars from months up to ``test_month``, and test on that month.

    Examples whose next month is before ``test_month`` (its first day) train the
    forest, those whose next month it is are held out, later ones are unused. Returns
    the forecasts of the held-out examples, with the actual stars, and those for
    the month after it. Saves the model and its record, whose errors are those of the held-out
    examples in stars. Without an example to learn from nothing is saved, and
    both tables are empty.
    """
    scratch = []
    examples = materialize(next_month.examples(history, contributors, commits), scratch=scratch)
    label = F.add_months("month", 1)
    test_day = F.lit(test_month).cast("date")
    train = examples.where((label < test_day) & F.col("next_stars").isNotNull())
    model = ml.train_growth_model(train.withColumn("growth", next_month.growth()), num_trees=num_trees, seed=seed,
                                  label="growth", features=next_month.FEATURES)
    if model is None:
        forecast = examples.limit(0).withColumn("expected_stars", F.lit(0.0))
    else:
        forecast = next_month.expected(ml.score(model, examples, next_month.FEATURES))
    held_out = materialize(forecast.where((label == test_day) & F.col("next_stars").isNotNull()).select(
        "repo_id", "stars", F.col("next_stars").alias("actual_stars"), "expected_stars"))
    coming = materialize(forecast.where(F.col("month") == test_day).select("repo_id", "stars", "expected_stars"))
    if model is not None:
        version = next_version(spark, registry)
        metrics = ml.evaluate(held_out, "actual_stars", "expected_stars").first().asDict()
        record_run(spark, model, metrics, model_path(registry, version), f"{registry}/runs", num_trees,
                   next_month.FEATURES, version)
        mark_ready(spark, model_path(registry, version))
    remove_scratch(spark, scratch)
    return held_out, coming
