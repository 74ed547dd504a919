import os

import pytest
from pyspark.sql import functions as F

from reviewlake.config import BRONZE_COLUMNS, GOLD_COLUMNS, RAW_COLUMNS
from reviewlake.jobs import stages as jobs
from reviewlake.plans import stages
from reviewlake.sources.landing import read_raw_reviews
from reviewlake.sources.layers import read_layer, read_run_log, write_layer

HEADER = "\t".join(RAW_COLUMNS)

# Invented review lines for the test; the odd ones are marked.
FILE_A = [
    "US\t001\tR1\tPX1\t9\tT\tBooks\t5\t1\t2\tY\tY\tnice\tLoved it <br /> a lot\t2015-01-02",
    "US\t002\tR2\tPX1\t9\tT\tBooks\t1\t0\t0\tN\ty\tbad\t\"Broke\" on day one, sadly\t2015-01-03",  # starts with a quote
    "US\t003\tR3\tPX2\t9\tT\tBooks\tzz\t0\t0\tN\tN\tx\tno rating here at all\t2015-01-03",  # bad rating
    "US\t004\tR4\tPX2\t9\tT\tBooks\t3\t0\t0\tN\tN\tx\tthe date is wrong here\t2015-13-40",  # bad date
    "US\t005\tR5\tPX2\t9\tT\tBooks\t4\t0\t0",  # cut short
    "US\t006\tR6\tPX3\t9\tT\tBooks\t4\t0\t0\tN\tN\tx\t ok \t2015-01-04",  # too short for gold
]
FILE_B = [
    "US\t001\tR1\tPX1\t9\tT\tBooks\t0\t5\t9\tY\tY\tnice\tinvalid rating version\t2015-01-02",  # invalid duplicate
    "US\t007\tR7\tPX3\t9\tT\tBooks\t2\t0\t0\tN\tN\tx\t<b></b><i></i>\t2015-01-05",  # only tags
    "US\t007\tR7\tPX3\t9\tT\tBooks\t2\t0\t0\tN\tN\tx\t<b></b><i></i>\t2015-01-05",  # exact repeat
]


def _landing(folder):
    os.makedirs(folder, exist_ok=True)
    for name, rows in [("reviews_a.tsv", FILE_A), ("reviews_b.tsv", FILE_B), ("reviews_c.tsv", [])]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join([HEADER] + rows) + "\n")
    return folder


def test_tsv_reader_keeps_every_line(spark, scratch):
    raw = read_raw_reviews(spark, _landing(f"{scratch}/landing"))
    rows = {r["review_id"]: r for r in raw.collect() if r["review_id"] != "R7"}
    assert raw.count() == len(FILE_A) + len(FILE_B)
    assert rows["R2"]["review_body"] == '"Broke" on day one, sadly'
    assert rows["R3"]["star_rating"] is None
    assert rows["R4"]["review_date"] is None
    assert rows["R5"]["review_body"] is None and rows["R5"]["review_date"] is None


def test_pipeline_layers_and_run_log(spark, scratch):
    landing = _landing(f"{scratch}/landing")
    lake = stages.Lake(root=f"{scratch}/lake")
    gold = stages.run_reviews_pipeline(spark, landing, lake)
    assert gold.columns == GOLD_COLUMNS
    got = {r["review_id"]: r for r in gold.collect()}
    # R1 valid once (its invalid re-delivery never displaces it); R3-R5 incomplete; R6 too short.
    assert sorted(got) == ["R1", "R2", "R7"]
    assert got["R1"]["clean_text"] == "loved it  a lot" and got["R7"]["clean_text"] == ""
    assert got["R2"]["sentiment_label"] == "negative" and got["R2"]["verified_purchase"] is False
    bronze = read_layer(spark, lake.root, "bronze")
    assert bronze.columns == BRONZE_COLUMNS and bronze.count() == 9
    assert bronze.select("source_file").distinct().first()[0] == landing
    log = read_run_log(spark, lake.run_log)
    keys = {(r["run_name"], r["key"]) for r in log.collect()}
    logged = {
        "bronze_ingest": ["rows_read", "columns", "source", "output"],
        "bronze_validation": ["row_count", "column_count", "distinct_reviews", "distinct_products", "duplicate_reviews",
                              "min_review_date", "max_review_date", "bronze_path", "columns", "schema"],
        "silver_refine": ["invalid_rows", "retention_ratio", "bronze_rows", "silver_rows", "process_date"],
        "gold_build": ["avg_review_length", "completeness_score", "balance_score", "total_rows", "n_columns", "columns",
                       "label_ratio_negative", "label_ratio_positive", *(f"missing_ratio_{c}" for c in GOLD_COLUMNS)],
    }
    assert keys == {(stage, key) for stage, names in logged.items() for key in names}
    dup = log.where((F.col("run_name") == "bronze_validation") & (F.col("key") == "duplicate_reviews")).first()
    assert dup["value_num"] == 2.0

    # A rerun writes a new complete version; readers see one bronze, never a doubled one.
    stages.bronze_ingest(spark, landing, lake)
    assert read_layer(spark, lake.root, "bronze").count() == 9


def test_gold_stage_requires_fields(spark, scratch):
    lake = stages.Lake(root=f"{scratch}/lake")
    silver = spark.createDataFrame([("R1", "P1")], "review_id string, product_id string")
    write_layer(silver, lake.root, "silver")
    with pytest.raises(ValueError, match="customer_id"):
        stages.gold_build(spark, lake)
    with pytest.raises(FileNotFoundError):
        read_layer(spark, lake.root, "gold")


def test_stage_jobs_write_their_side_outputs(spark, small, monkeypatch):
    lakes = []
    made = jobs._lake
    monkeypatch.setattr(jobs, "_lake", lambda session: lakes.append(made(session)) or lakes[-1])
    profile = jobs.bronze_validation(spark, small).first()
    schema = jobs.recorded_schema(spark, small)
    silver = jobs.silver_refine(spark, small)
    assert profile["column_count"] == schema.count() == len(BRONZE_COLUMNS)
    assert silver.count() == silver.select("review_id").distinct().count() > 0
    for lake, stage, key in zip(lakes, ("bronze_validation", "bronze_validation", "silver_refine"), ("bronze_path", "schema", "silver_rows")):
        log = read_run_log(spark, lake.run_log).where((F.col("run_name") == stage) & (F.col("key") == key))
        assert log.first()["value_text"]
    assert read_layer(spark, lakes[0].root, "bronze_null_counts").count() == len(BRONZE_COLUMNS)
