"""The sentiment model sweep: sample, split, featurise, fit, score, log and save.

Only the vocabulary, idf values, model coefficients and metric rows reach the
driver; their size is bounded by the feature cap and the label count, not by the
number of reviews.  The training and test feature frames are persisted once and
shared by every variant, and the linear fits of all variants share their passes over
the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.config import LABELS, MAX_FEATURES, SAMPLE_FRACTION, SAMPLE_SEED, SPLIT_SEED, TEST_FRACTION
from reviewlake.operators import evaluation, features, models, sampling
from reviewlake.operators.joint_fit import BLOCK, fit_together
from reviewlake.sources.layers import append_run_log, new_run_id, utc_now, write_layer

RUN_LOG_COLUMNS = "run_id string, run_name string, kind string, key string, value_num double, value_text string, logged_at timestamp"


@dataclass(frozen=True)
class Variant:
    """One classifier setting of the sweep."""

    variant_name: str
    family: str
    param_name: str
    param_value: float
    max_iter: int | None
    class_weight: str | None
    sweep_order: int


def read_variants(variants: DataFrame, family: str | None = None, names=None) -> list[Variant]:
    """The sweep's settings in sweep order (a small configuration table)."""
    if family:
        variants = variants.where(F.col("family") == family)
    if names:
        variants = variants.where(F.col("variant_name").isin(list(names)))
    rows = variants.orderBy("sweep_order").collect()
    return [
        Variant(r["variant_name"], r["family"], r["param_name"], float(r["param_value"]),
                None if r["max_iter"] is None else int(r["max_iter"]), r["class_weight"], int(r["sweep_order"]))
        for r in rows
    ]


@dataclass
class TrainingSet:
    """Featurised training rows, the featuriser and the label facts the fits need."""

    featurizer: PipelineModel
    train: DataFrame
    labels: list[str]
    counts: dict[str, int]

    @property
    def rows(self) -> int:
        return sum(self.counts.values())


def prepare_training(fit: DataFrame, max_features: int = MAX_FEATURES) -> TrainingSet:
    """Fits the featuriser on the fit rows and persists their feature vectors."""
    featurizer = features.fit_featurizer(fit, max_features)
    counts = models.label_counts_local(fit)
    labels = [x for x in LABELS if x in counts]
    train = featurizer.transform(fit).select("review_id", "sentiment_label", "features")
    train = models.with_label_position(train, labels)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    return TrainingSet(featurizer, train, labels, counts)


# Training rows per partition of the fit input.  Every optimiser iteration is one
# Spark job over all partitions, so small training sets use few partitions (less
# per-iteration overhead) while large ones still spread over the cluster.
ROWS_PER_FIT_PARTITION = 20_000

# Training rows at most per partition of the joint fits.
MOST_ROWS_PER_TASK = 250_000

# The iteration cap of a linear variant that names none.
MOST_ITERATIONS = 5_000


def _fit_all(jobs, threads: int):
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        return list(pool.map(lambda job: job[0].fit(job[1]), jobs))


def fit_input(ts: TrainingSet) -> DataFrame:
    """The persisted training rows, coalesced to a partition count that follows their size."""
    parts = max(1, -(-ts.rows // ROWS_PER_FIT_PARTITION))
    current = ts.train.rdd.getNumPartitions()
    return ts.train.coalesce(parts) if parts < current else ts.train


def joint_fit_input(ts: TrainingSet) -> DataFrame:
    """The training rows in as many partitions as tasks run at once, in more only where those would grow large.

    Each partition returns a gradient per fit and step, however few rows it has.
    """
    at_once = min(ts.train.sparkSession.sparkContext.defaultParallelism, -(-ts.rows // BLOCK))
    parts = max(1, at_once, -(-ts.rows // MOST_ROWS_PER_TASK))
    return ts.train.coalesce(parts) if ts.train.rdd.getNumPartitions() > parts else ts.train.repartition(parts)


def fit_variants(ts: TrainingSet, variants: list[Variant], threads: int = 8) -> dict[str, list]:
    """Fitted classifier stages per variant name, ending in a LabelArgmax stage."""
    view = fit_input(ts)
    linear, bayes = {}, [v for v in variants if v.family == "naive_bayes"]
    for v in variants:
        iters = v.max_iter or MOST_ITERATIONS
        if v.family == "logistic":
            linear[v.variant_name] = models.logistic_fits(v.param_value, ts.labels, ts.counts, iters)
        elif v.family == "linear_svm":
            linear[v.variant_name] = models.svm_fits(v.param_value, ts.labels, ts.rows, iters)
        elif v.family != "naive_bayes":
            raise ValueError(f"unknown model family {v.family!r}")
    out = {}
    if linear:
        fits = [fit for one in linear.values() for fit in one]
        terms = len(ts.featurizer.stages[1].vocabulary)
        found = iter(fit_together(joint_fit_input(ts).withColumnRenamed("_k", "label"), terms, [total for _, total in fits],
                                  [fit for fit, _ in fits], models.DEFAULT_TOL))
        for name, one in linear.items():
            out[name] = [models.linear_scorer([next(found) for _ in one]), models.score_decoder(ts.labels)]
    fitted = _fit_all([(models.naive_bayes_estimator(v.param_value), view) for v in bayes], threads)
    for v, model in zip(bayes, fitted):
        out[v.variant_name] = [model, models.naive_bayes_decoder(model, ts.labels, ts.counts)]
    return out


def full_model(featurizer: PipelineModel, stages: list) -> PipelineModel:
    """Featuriser and classifier as one model that scores raw clean_text."""
    return PipelineModel(stages=list(featurizer.stages) + list(stages))


def predict(stages: list, featurised: DataFrame) -> DataFrame:
    """Applies classifier stages to rows that already carry feature vectors."""
    return PipelineModel(stages=stages).transform(featurised)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def save_models(named: dict[str, PipelineModel], folder: str, threads: int = 8) -> dict[str, str]:
    """Saves each model under folder/<name>, several at a time; returns the paths."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        paths = pool.map(lambda item: save_model(item[1], f"{folder}/{item[0]}"), named.items())
        return dict(zip(named, paths))


def variant_params(v: Variant) -> list[tuple[str, str]]:
    """What a run log tells about a variant's setting."""
    params = [(v.param_name, str(v.param_value)), ("family", v.family)]
    if v.max_iter is not None:
        params.append(("max_iter", str(v.max_iter)))
    if v.class_weight:
        params.append(("class_weight", v.class_weight))
    return params


def variant_log_rows(spark: SparkSession, v: Variant, run_id: str, scores: dict, model_path: str | None,
                     seed: int) -> DataFrame:
    now = utc_now()
    rows = [(run_id, v.variant_name, "param", k, None, val, now) for k, val in [*variant_params(v), ("seed", str(seed))]]
    rows += [(run_id, v.variant_name, "metric", k, float(scores[k]), None, now) for k in ("precision", "recall", "f1_score")]
    tags = {"status": "FINISHED"} | ({"model_path": model_path} if model_path else {})
    rows += [(run_id, v.variant_name, "tag", k, None, val, now) for k, val in tags.items()]
    return spark.createDataFrame(rows, RUN_LOG_COLUMNS)


@dataclass
class SweepResult:
    """What a sweep leaves behind: scores, saved models and the frames to score with."""

    scores: DataFrame
    model_paths: dict[str, str]
    classifiers: dict[str, list]
    training: TrainingSet
    test: DataFrame
    test_predictions: DataFrame
    variants: list[Variant]
    cached: list

    def release(self) -> None:
        """Frees every frame the sweep persisted."""
        for frame in self.cached:
            frame.unpersist()


def run_sweep(
    spark: SparkSession,
    gold: DataFrame,
    variants: list[Variant],
    work: str,
    run_log: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    sample_seed: int = SAMPLE_SEED,
    test_fraction: float = TEST_FRACTION,
    split_seed: int = SPLIT_SEED,
    max_features: int = MAX_FEATURES,
    threads: int = 8,
    save: bool = True,
) -> SweepResult:
    """Fits every variant on one shared split of a sample of gold and scores the test rows.

    Returns one row per variant: variant_name, family, param_value, train_rows,
    test_rows, precision, recall, f1_score.  Each model is saved with its featuriser
    under ``work/models/<variant_name>`` unless ``save`` is off, and its parameters, the split's
    seed, metrics, status and model path are appended to the run log.
    """
    rows = gold.select("review_id", "clean_text", "sentiment_label")
    split = sampling.train_test_split(sampling.sample_rows(rows, fraction, sample_seed), test_fraction, split_seed)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    ts = prepare_training(train_rows, max_features)
    test = ts.featurizer.transform(test_rows).select("review_id", "clean_text", "sentiment_label", "features")
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    n_test = test.count()
    classifiers = fit_variants(ts, variants, threads)
    preds = None
    for v in variants:
        p = predict(classifiers[v.variant_name], test).select(
            F.lit(v.variant_name).alias("variant_name"), "review_id", "sentiment_label", "prediction")
        preds = p if preds is None else preds.unionByName(p)
    preds = preds.persist(StorageLevel.MEMORY_AND_DISK)
    scores = {r["variant_name"]: r.asDict() for r in evaluation.macro_scores(preds, ["variant_name"]).collect()}
    model_paths = save_models(
        {v.variant_name: full_model(ts.featurizer, classifiers[v.variant_name]) for v in variants},
        f"{work}/models", threads) if save else {}
    logs = []
    for v in variants:
        got = scores.get(v.variant_name, {"precision": 0.0, "recall": 0.0, "f1_score": 0.0})
        logs.append(variant_log_rows(spark, v, new_run_id(), got, model_paths.get(v.variant_name), split_seed))
    if run_log and logs:
        log = logs[0]
        for extra in logs[1:]:
            log = log.unionByName(extra)
        append_run_log(log, run_log)
    out_rows = [
        (v.variant_name, v.family, v.param_value, ts.rows, n_test,
         float(scores.get(v.variant_name, {}).get("precision") or 0.0),
         float(scores.get(v.variant_name, {}).get("recall") or 0.0),
         float(scores.get(v.variant_name, {}).get("f1_score") or 0.0))
        for v in variants
    ]
    table = spark.createDataFrame(
        out_rows,
        "variant_name string, family string, param_value double, train_rows bigint, test_rows bigint, "
        "precision double, recall double, f1_score double",
    )
    table = spark.createDataFrame(table.collect(), table.schema)
    return SweepResult(table, model_paths, classifiers, ts, test, preds, variants, [split, ts.train, test, preds])


def seed_stability(spark: SparkSession, gold: DataFrame, variants: list[Variant], work: str, seeds: Sequence[int],
                   run_log: str | None = None, **settings) -> DataFrame:
    """How each variant's test F1 varies when all of gold is split by different seeds.

    One row per variant: variant_name, family, runs, mean_f1, min_f1, max_f1 and stddev_f1, which is
    null for a single seed.  Every fit is logged with its seed.
    """
    scores = []
    for seed in seeds:
        result = run_sweep(spark, gold, variants, work, run_log, fraction=1.0, split_seed=seed, save=False, **settings)
        scores.append(result.scores)
        result.release()
    f1 = F.col("f1_score")
    return reduce(DataFrame.unionByName, scores).groupBy("variant_name", "family").agg(
        F.count(f1).cast("int").alias("runs"), F.avg(f1).alias("mean_f1"), F.min(f1).alias("min_f1"), F.max(f1).alias("max_f1"),
        F.stddev_samp(f1).alias("stddev_f1"))


def best_variant(result: SweepResult) -> Variant:
    """Highest test F1, the earlier sweep position on ties."""
    by_name = {r["variant_name"]: r["f1_score"] for r in result.scores.collect()}
    return sorted(result.variants, key=lambda v: (-by_name[v.variant_name], v.sweep_order))[0]


def score_with_saved_model(spark: SparkSession, gold: DataFrame, model_path: str, variant_name: str,
                           work: str | None = None) -> DataFrame:
    """Labels every gold row with a saved model; writes the scored table when ``work`` is set."""
    model = PipelineModel.load(model_path)
    scored = model.transform(gold.select("review_id", "clean_text")).select(
        "review_id", F.lit(variant_name).alias("variant_name"), "prediction")
    if work:
        return spark.read.parquet(write_layer(scored, work, "scored_reviews"))
    return scored


def fit_on_all(gold: DataFrame, variants: list[Variant], max_features: int = MAX_FEATURES,
               threads: int = 8) -> tuple[TrainingSet, dict[str, list]]:
    """Featuriser and variants fitted on every gold row.

    The gold rows are persisted while the featuriser and models are fitted (they are
    read for the vocabulary, the label counts and the feature vectors); the feature
    vectors stay persisted in the returned training set.
    """
    rows = gold.select("review_id", "clean_text", "sentiment_label").persist(StorageLevel.MEMORY_AND_DISK)
    ts = prepare_training(rows, max_features)
    fitted = fit_variants(ts, variants, threads)
    rows.unpersist()
    return ts, fitted
