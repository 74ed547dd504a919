import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewlake.config import LABELS
from reviewlake.jobs import tables
from reviewlake.plans import registry, training


def _variants(spark, small, names):
    return training.read_variants(tables.read_table(spark, small, "model_variants"), names=names)


def _majority_f1(gold):
    counts = {r[0]: r[1] for r in gold.groupBy("sentiment_label").count().collect()}
    n, top = sum(counts.values()), max(counts.values())
    return (2 * top / (n + top)) / len(counts)


def test_saved_model_predicts_the_same(spark, small, scratch):
    gold = tables.gold(spark, small).select("review_id", "clean_text", "sentiment_label")
    variants = _variants(spark, small, ["logreg_c1", "nb_alpha1"])
    ts, fitted = training.fit_on_all(gold, variants, max_features=1000)
    for v in variants:
        model = training.full_model(ts.featurizer, fitted[v.variant_name])
        path = training.save_model(model, f"{scratch}/{v.variant_name}")
        text_only = gold.select("review_id", "clean_text")
        before = model.transform(text_only).select("review_id", F.col("prediction").alias("b"))
        after = PipelineModel.load(path).transform(text_only).select("review_id", F.col("prediction").alias("a"))
        joined = before.join(after, "review_id")
        assert joined.count() == gold.count()
        assert joined.where(F.col("a") != F.col("b")).count() == 0


def test_sweep_reports_every_variant(spark, small, scratch):
    gold = tables.gold(spark, small)
    variants = _variants(spark, small, ["logreg_c1", "svm_ovr_c1", "nb_alpha1", "nb_alpha2"])
    result = training.run_sweep(spark, gold, variants, scratch, run_log=f"{scratch}/run_log",
                                max_features=1000)
    rows = result.scores.collect()
    assert [r["variant_name"] for r in rows] == [v.variant_name for v in variants]
    assert len({(r["train_rows"], r["test_rows"]) for r in rows}) == 1
    for r in rows:
        assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1 and 0 <= r["f1_score"] <= 1
    log = spark.read.parquet(f"{scratch}/run_log")
    assert log.where((F.col("key") == "f1_score")).count() == len(variants)
    best = training.best_variant(result)
    scored = training.score_with_saved_model(spark, gold, result.model_paths[best.variant_name], best.variant_name)
    assert scored.count() == gold.count()


def test_joint_fits_of_few_rows_use_few_tasks(spark):
    rows = spark.range(50).repartition(40)
    assert training.joint_fit_input(training.TrainingSet(None, rows, ["positive"], {"positive": 50})).rdd.getNumPartitions() == 1


def test_registering_twice_keeps_the_first_model(spark, small, scratch):
    gold = tables.gold(spark, small)
    swept = training.run_sweep(spark, gold, _variants(spark, small, ["nb_alpha1", "nb_alpha2"]), scratch, max_features=300)
    first = registry.register_best(spark, gold, swept, scratch, max_features=300).collect()
    second = registry.register_best(spark, gold, swept, scratch, max_features=300).orderBy("version").collect()
    assert [(r["version"], r["is_current"]) for r in first] == [(1, True)]
    assert [(r["version"], r["is_current"]) for r in second] == [(1, False), (2, True)]
    assert tuple(second[0])[:-1] == tuple(first[0])[:-1] and second[0]["model_path"] != second[1]["model_path"]
    assert second[1]["train_rows"] == gold.count() and second[1]["tags"]["family"] == "naive_bayes"
    texts = spark.createDataFrame([("never seen words",), ("",), ("great",)], "clean_text string")
    for r in second:
        found = PipelineModel.load(r["model_path"]).transform(texts).select("prediction").collect()
        assert {f[0] for f in found} <= set(LABELS)


def test_stability_over_seeds(spark, small, scratch):
    gold, variants = tables.gold(spark, small), _variants(spark, small, ["nb_alpha1"])
    found = training.seed_stability(spark, gold, variants, scratch, [1, 2], f"{scratch}/run_log", max_features=300).first()
    log = spark.read.parquet(f"{scratch}/run_log")
    scores = [r["value_num"] for r in log.where("key = 'f1_score'").collect()]
    assert {r["value_text"] for r in log.where("key = 'seed'").collect()} == {"1", "2"}
    assert (found["runs"], found["min_f1"], found["max_f1"]) == (2, min(scores), max(scores))
    assert abs(found["mean_f1"] - sum(scores) / 2) < 1e-12
    assert abs(found["stddev_f1"] - abs(scores[0] - scores[1]) / 2**0.5) < 1e-12
