"""The star model: features, hold-out, random forest, evaluation and scoring.

Features are per-repository counts built with one partial aggregate per child
table and left joins on the repository key, so a repository with a tenth of
all commits is a single row before any join. Training and scoring run in
MLlib (``VectorAssembler`` + ``RandomForestRegressor``) on the cluster;
scoring is one ``transform`` over a DataFrame, never a per-row call.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemetrics.functions import exprs as X

FEATURES = ["stars", "forks", "contributors_count", "commit_frequency"]
#: A forest is fitted on more partitions than ``FOREST_PARTITIONS`` only if each has ``PARTITION_ROWS`` rows.
FOREST_PARTITIONS, PARTITION_ROWS = 32, 500_000


def repository_features(repos: DataFrame, contributors: DataFrame,
                        commits: DataFrame) -> DataFrame:
    """Per repository: stars, forks, contributor rows and commit rows (0 when none)."""
    people = contributors.groupBy("repo_id").agg(F.count(F.lit(1)).alias("contributors_count"))
    activity = commits.groupBy("repo_id").agg(F.count(F.lit(1)).alias("commit_frequency"))
    base = repos.select(F.col("id").alias("repo_id"), "full_name", "stars", "forks")
    return (base.join(people, "repo_id", "left").join(activity, "repo_id", "left")
            .select("repo_id", "full_name", "stars", "forks",
                    F.coalesce("contributors_count", F.lit(0)).cast("bigint")
                    .alias("contributors_count"),
                    F.coalesce("commit_frequency", F.lit(0)).cast("bigint")
                    .alias("commit_frequency")))


def star_label() -> F.Column:
    """The synthetic label: stars + 0.5 forks + 0.1 commit rows + 10."""
    return (F.col("stars").cast("double") + F.lit(0.5) * F.col("forks").cast("double")
            + F.lit(0.1) * F.col("commit_frequency").cast("double") + F.lit(10.0))


def training_set(repos: DataFrame, contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Repositories with known stars and forks, their features and the label."""
    f = repository_features(repos, contributors, commits)
    return (f.where(F.col("stars").isNotNull() & F.col("forks").isNotNull())
            .select("repo_id", "stars", "forks", "contributors_count", "commit_frequency",
                    star_label().alias("label")))


TRAINING_SET_SQL = """
with p as (select repo_id, count(*) as n from contributors group by repo_id),
a as (select repo_id, count(*) as n from commits group by repo_id),
f as (select r.id as repo_id, r.stars, r.forks, coalesce(p.n, 0) as contributors_count,
             coalesce(a.n, 0) as commit_frequency
      from repositories r left join p on r.id = p.repo_id left join a on r.id = a.repo_id
      where r.stars is not null and r.forks is not null)
select repo_id, stars, forks, contributors_count, commit_frequency,
       cast(stars as double) + 0.5 * cast(forks as double)
         + 0.1 * cast(commit_frequency as double) + 10.0 as label
from f
"""


def split_train_test(training: DataFrame, seed: int = 42, percent: int = 20) -> DataFrame:
    """Adds ``held_out``: a hash of the repository id, independent of partitioning."""
    return training.withColumn("held_out", X.held_out("repo_id", seed, percent))


SPLIT_TRAIN_TEST_SQL = f"""
with t as ({TRAINING_SET_SQL})
select repo_id,
  (cast(('0x' || substr(md5('42:' || cast(repo_id as varchar)), 1, 8)) as ubigint) % 100) < 20
    as held_out
from t
"""


def train_growth_model(train: DataFrame, num_trees: int = 100, seed: int = 42,
                       label: str = "label", max_depth: int = 10, max_bins: int = 128,
                       partitions: int | None = None,
                       features: list[str] = FEATURES) -> PipelineModel | None:
    """Fit the random forest on the given features; None when there are no rows.

    Trees consider all features at every split and grow to ``max_depth``,
    closer to an unpruned forest than MLlib's defaults. MLlib draws each
    tree's sample partition by partition, so the rows are dealt by ``repo_id``
    to ``partitions`` and sorted there: equal rows then give an equal forest, in
    whatever order they come. Each partition sends a histogram of every node of every tree, however
    few rows it has. So there are by default ``spark.sql.shuffle.partitions``, but no
    more than ``FOREST_PARTITIONS`` until the rows fill them.
    """
    rows = train.count()
    if not rows:
        return None
    usual = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = partitions or max(min(usual, FOREST_PARTITIONS), rows // PARTITION_ROWS)
    train = train.repartition(count, "repo_id").sortWithinPartitions("repo_id", *features, label)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol=label,
                                   predictionCol="prediction", numTrees=num_trees, seed=seed,
                                   featureSubsetStrategy="all", maxDepth=max_depth,
                                   maxBins=max_bins)
    cast = train.select(*[F.col(c).cast("double").alias(c) for c in features],
                        F.col(label).cast("double").alias(label))
    return Pipeline(stages=[assembler, forest]).fit(cast)


def score(model: PipelineModel, features: DataFrame, names: list[str] = FEATURES) -> DataFrame:
    """Add ``prediction`` from the model; NULL features count as 0.

    The input columns are returned unchanged, with their stored types.
    """
    originals = [c for c in features.columns]
    kept = features.select(*[F.col(c).alias(f"__in_{c}") for c in originals],
                           *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                             for c in names])
    out = model.transform(kept)
    return out.select(*[F.col(f"__in_{c}").alias(c) for c in originals], "prediction")


# Sums in evaluation run over exact decimals, so the result does not depend
# on the order in which partitions are added up.
_EXACT = "decimal(38,12)"


def _exact_sum(col: F.Column) -> F.Column:
    return F.sum(col.cast(_EXACT)).cast("double")


def evaluate(predictions: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """One row: n, mean absolute error and R squared of the given rows.

    R squared is NULL when all labels are equal; with no rows, mae and r2
    are NULL.
    """
    mean = predictions.agg((_exact_sum(F.col(label)) / F.count(F.lit(1)).cast("double"))
                           .alias("__mean"))
    e = F.col(label) - F.col(prediction)
    d = F.col(label) - F.col("__mean")
    sums = (predictions.crossJoin(F.broadcast(mean))
            .agg(F.count(F.lit(1)).alias("n"), _exact_sum(F.abs(e)).alias("sae"),
                 _exact_sum(e * e).alias("sse"), _exact_sum(d * d).alias("sst")))
    return sums.select(
        "n", F.when(F.col("n") > 0, F.col("sae") / F.col("n").cast("double")).alias("mae"),
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"))


def predict_growth(model: PipelineModel, repos: DataFrame, contributors: DataFrame,
                   commits: DataFrame, repo_ids: DataFrame | None = None) -> DataFrame:
    """Expected stars next month for every repository (or the requested ids).

    An id that is not stored gives no row. ``gain`` is the prediction minus
    the current stars (NULL stars count as 0).
    """
    if repo_ids is not None:
        wanted = repo_ids.select(F.col("repo_id").alias("id")).distinct()
        repos = repos.join(wanted, "id", "left_semi")
        contributors = contributors.join(repo_ids.select("repo_id").distinct(), "repo_id",
                                         "left_semi")
        commits = commits.join(repo_ids.select("repo_id").distinct(), "repo_id", "left_semi")
    scored = score(model, repository_features(repos, contributors, commits))
    expected = F.round("prediction", 2)
    return scored.select("repo_id", F.col("stars").alias("current_stars"),
                         expected.alias("expected_stars_next_month"),
                         (expected - F.coalesce(F.col("stars"), F.lit(0)).cast("double"))
                         .alias("gain"))


def top_growth(scorer, repos: DataFrame, contributors: DataFrame, commits: DataFrame,
               pool: int = 50, k: int = 10) -> DataFrame:
    """Among the ``pool`` most-starred repositories, the k with the largest gain.

    ``scorer`` maps a feature DataFrame to the same rows with a
    ``prediction`` column (``lambda f: score(model, f)`` for a saved model).
    The pool is chosen first and the child tables are reduced to its ids with
    a broadcast semi-join of at most ``pool`` rows, so only those
    repositories are aggregated and scored. Equal gains keep pool order.
    """
    order = [F.desc_nulls_first("stars"), F.asc("id")]
    chosen = repos.orderBy(*order).limit(pool)
    chosen = chosen.withColumn("pool_position", F.row_number().over(Window.orderBy(*order)))
    ids = F.broadcast(chosen.select(F.col("id").alias("repo_id")))
    features = repository_features(chosen, contributors.join(ids, "repo_id", "left_semi"),
                                   commits.join(ids, "repo_id", "left_semi"))
    positions = chosen.select(F.col("id").alias("repo_id"), "pool_position")
    scored = scorer(features).join(positions, "repo_id")
    predicted = F.round("prediction", 2)
    ranked = scored.select("repo_id", F.col("full_name").alias("name"),
                           F.col("stars").alias("current_stars"),
                           predicted.alias("predicted_stars"), "pool_position")
    gain = F.col("predicted_stars") - F.coalesce("current_stars", F.lit(0)).cast("double")
    rank_order = [gain.desc(), F.asc("pool_position")]
    top = ranked.orderBy(*rank_order).limit(k)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*rank_order)).cast("int"))
            .select("position", "repo_id", "name", "current_stars", "predicted_stars"))
