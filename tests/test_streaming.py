import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.config import RAW_COLUMNS
from reviewlake.operators import quality, snapshots
from reviewlake.plans import repair
from reviewlake.sources.layers import read_layer
from reviewlake.streaming import files, merge

from helpers import as_sorted, line, lines_frame

HEADER = "\t".join(RAW_COLUMNS)


def _landing_table(spark, names):
    rows = [(n, dt.date(2015, 1, 1), dt.datetime(2015, 1, 2, i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_name string, batch_date date, arrived_at timestamp_ntz")


def test_merge_keeps_latest_delivery_and_is_idempotent(spark, scratch):
    rows = [
        line(review_id="R1", total_votes="1", file_name="f1"),
        line(review_id="R1", total_votes="7", review_body="edited later body text", file_name="f2"),
        line(review_id="R2", star_rating="9", file_name="f2"),  # invalid: never inserts
        line(review_id="R3", file_name="f1"),
        line(review_id="R3", star_rating="0", file_name="f2"),  # invalid: never replaces
    ]
    lines = lines_frame(spark, rows)
    landing = _landing_table(spark, ["f1", "f2"])
    root = f"{scratch}/lake"
    counts = {r["file_name"]: r for r in merge.merge_files(spark, lines, landing, root).collect()}
    assert (counts["f1"]["inserted"], counts["f1"]["replaced"], counts["f1"]["rejected"]) == (2, 0, 0)
    assert (counts["f2"]["inserted"], counts["f2"]["replaced"], counts["f2"]["rejected"]) == (0, 1, 2)
    silver = {r["review_id"]: r for r in merge.current_silver(spark, root).collect()}
    assert sorted(silver) == ["R1", "R3"]
    assert silver["R1"]["total_votes"] == 7 and silver["R1"]["source_file"] == "f2"
    before = sorted(tuple(r) for r in merge.current_gold(spark, root).collect())
    again = merge.merge_files(spark, lines, landing, root)
    assert again.count() == 0
    assert sorted(tuple(r) for r in merge.current_gold(spark, root).collect()) == before


def test_merge_drops_gold_row_when_latest_version_fails(spark, scratch):
    lines = lines_frame(spark, [line(review_id="R1", file_name="f1"),
                                line(review_id="R1", review_body=" tiny ", file_name="f2")])
    root = f"{scratch}/lake"
    merge.merge_files(spark, lines.where(F.col("file_name") == "f1"), _landing_table(spark, ["f1", "f2"]), root)
    assert merge.current_gold(spark, root).count() == 1
    merge.merge_files(spark, lines.where(F.col("file_name") == "f2"), _landing_table(spark, ["f1", "f2"]), root)
    assert merge.current_gold(spark, root).count() == 0
    assert merge.current_silver(spark, root).count() == 1


def _write(folder, name, body_lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER] + body_lines) + "\n")


def _row(review_id, date, market="US"):
    # A made-up delivered line for the tests.
    return "\t".join([market, "1", review_id, "PX1", "9", "T", "Books", "5", "0", "0", "N", "Y", "h",
                      "a long enough body", date])


def test_stream_daily_counts_watermark(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    table, checkpoint = f"{scratch}/counts", f"{scratch}/checkpoint"
    batches = [
        [_row("R1", "2015-03-01"), _row("R2", "2015-03-31")],
        [_row("R3", "2015-03-01"), _row("R4", "2015-02-28"), _row("R5", "")],  # 03-01 is exactly 30 days back
        [_row("R6", "2015-06-01")],
        [_row("R7", "2015-05-01"), _row("R8", "2015-05-02", "UK")],  # 05-01 is 31 days back: late
    ]
    query = days = None
    try:
        for i, rows in enumerate(batches):
            _write(landing, f"reviews_{i}.tsv", rows)
            if i in (0, 2):  # the third file is taken by restarted queries
                if query is not None:
                    query.stop()
                    days.stop()
                query = files.start_daily_counts(spark, landing, table, checkpoint)
                days = files.start_day_log(spark, landing, f"{scratch}/days", f"{scratch}/days-checkpoint")
            query.processAllAvailable()
            days.processAllAvailable()
    finally:
        for started in (query, days):
            if started is not None:
                started.stop()
    got = {(str(r[0]), r[1]): r[2] for r in files.daily_counts(spark, table).collect()}
    assert got == {("2015-03-01", "US"): 2, ("2015-03-31", "US"): 1, ("2015-06-01", "US"): 1,
                   ("2015-05-02", "UK"): 1}
    late = {r[0]: tuple(r)[1:] for r in files.logged_late_rows(spark, f"{scratch}/days").collect()}
    assert late == {"reviews_0.tsv": (2, 0, 0), "reviews_1.tsv": (3, 1, 1), "reviews_2.tsv": (1, 0, 0), "reviews_3.tsv": (2, 1, 0)}


def test_daily_counts_drop_late_rows_of_files_that_wait_together(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/counts"
    os.makedirs(landing)
    for i, rows in enumerate([
        [_row("R1", "2015-03-01")],
        [_row("R2", "2015-06-01")],
        [_row("R3", "2015-03-02"), _row("R4", "2015-05-02")],  # 03-02 is late after the second file
    ]):
        _write(landing, f"reviews_{i}.tsv", rows)
        os.utime(f"{landing}/reviews_{i}.tsv", (1_700_000_000 + i,) * 2)
    query = files.start_daily_counts(spark, landing, table, f"{scratch}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert {str(r[0]): r[2] for r in files.daily_counts(spark, table).collect()} == {"2015-03-01": 1, "2015-06-01": 1, "2015-05-02": 1}


def test_daily_counts_keep_their_state_in_few_partitions(spark, scratch):
    landing, key = f"{scratch}/landing", "spark.sql.shuffle.partitions"
    os.makedirs(landing)
    _write(landing, "reviews_0.tsv", [_row("R1", "2015-03-01")])
    usual = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        query = files.start_daily_counts(spark, landing, f"{scratch}/counts", f"{scratch}/checkpoint")
        try:
            assert spark.conf.get(key) == "40"
            query.processAllAvailable()
            assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] <= files.FEW_PARTITIONS
        finally:
            query.stop()
    finally:
        spark.conf.set(key, usual)


def test_stream_bronze_takes_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out, checkpoint = f"{scratch}/bronze", f"{scratch}/checkpoint"
    query = None
    try:
        for i in range(3):
            _write(landing, f"reviews_{i}.tsv", [_row(f"R{i}a", "2015-01-01"), _row(f"R{i}b", "2015-01-02")])
            if query is None:
                query = files.start_bronze_stream(spark, landing, out, checkpoint)
            query.processAllAvailable()
        query.stop()
        # A restarted query resumes from its checkpoint without rereading files.
        query = files.start_bronze_stream(spark, landing, out, checkpoint)
        query.processAllAvailable()
    finally:
        query.stop()
    bronze = spark.read.parquet(out)
    assert bronze.count() == 6
    log = files.start_file_log(spark, out, f"{scratch}/log", f"{scratch}/log-checkpoint")
    try:
        log.processAllAvailable()
    finally:
        log.stop()
    per_file = {r["file_name"]: r["rows"] for r in files.file_log(spark, f"{scratch}/log").collect()}
    assert per_file == {"reviews_0.tsv": 2, "reviews_1.tsv": 2, "reviews_2.tsv": 2}


def test_stream_bronze_takes_waiting_files_together(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/bronze"
    os.makedirs(landing)
    for i in range(4):
        _write(landing, f"reviews_{i}.tsv", [_row(f"R{i}", "2015-01-01")])
    query = files.start_bronze_stream(spark, landing, out, f"{scratch}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    bronze = spark.read.parquet(out)
    assert sorted(r["file_name"] for r in bronze.collect()) == [f"reviews_{i}.tsv" for i in range(4)]
    assert bronze.select("ingestion_timestamp").distinct().count() == 1


def test_gold_stream_keeps_every_part_and_learns_of_new_arrivals(spark, scratch):
    landing, root, checkpoint = f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/checkpoint"
    arrived = []
    query = None
    try:
        for i, (name, part, rows) in enumerate([
            ("f1.tsv", "a", [_row("R1", "2015-01-01"), _row("R2", "2015-01-01")]),
            ("f1.tsv", "b", [_row("R3", "2015-01-01"), _row("R4", "2015-01-01") + "\tsixteenth field"]),
            ("f2.tsv", "a", [_row("R1", "2015-02-02")]),
        ]):
            arrived[:] = sorted({*arrived, name})
            os.makedirs(f"{landing}/file_name={name}", exist_ok=True)
            _write(f"{landing}/file_name={name}", f"{part}.tsv", rows)
            if query is None or i == 1:  # the second file is taken by a restarted query
                if query is not None:
                    query.stop()
                query = files.start_gold_stream(spark, landing, lambda: _landing_table(spark, arrived), root, checkpoint)
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
    gold = {r["review_id"]: str(r["review_date"]) for r in merge.current_gold(spark, root).collect()}
    assert gold == {"R1": "2015-02-02", "R2": "2015-01-01", "R3": "2015-01-01", "R4": "2015-01-01"}
    totals = [r["total_rows"] for r in spark.read.parquet(f"{root}/gold_manifests").orderBy("created_at").collect()]
    assert totals == [2, 4, 4]


def test_gold_stream_merges_waiting_files_together_in_order_of_arrival(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/lake"
    os.makedirs(landing)
    names = [f"f{i}.tsv" for i in range(3)]
    for i, name in reversed(list(enumerate(names))):  # the newest delivery lands first
        _write(landing, name, [_row("R1", f"2015-01-0{i + 1}"), _row(f"S{i}", "2015-01-01")])
    query = files.start_gold_stream(spark, landing, lambda: _landing_table(spark, names), root, f"{scratch}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    gold = {r["review_id"]: str(r["review_date"]) for r in merge.current_gold(spark, root).collect()}
    assert gold == {"R1": "2015-01-03", "S0": "2015-01-01", "S1": "2015-01-01", "S2": "2015-01-01"}
    counts = {r["file_name"]: (r["inserted"], r["replaced"]) for r in merge.merged_files(spark, root).collect()}
    assert counts == {"f0.tsv": (2, 0), "f1.tsv": (1, 1), "f2.tsv": (1, 1)}
    assert [r["total_rows"] for r in spark.read.parquet(f"{root}/gold_manifests").collect()] == [4]


def test_sixteenth_field_is_no_file_name(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/bronze"
    os.makedirs(landing)
    _write(landing, "reviews_0.tsv", [_row("R1", "2015-01-01") + "\tsixteenth field"])
    query = files.start_bronze_stream(spark, landing, out, f"{scratch}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r["file_name"] for r in spark.read.parquet(out).collect()] == ["reviews_0.tsv"]


def test_stopped_merge_shows_nothing_and_resumes_at_its_file(spark, scratch, monkeypatch):
    lines = lines_frame(spark, [line(review_id="R1", file_name="f1"), line(review_id="R1", file_name="f2"),
                                line(review_id="R2", file_name="f2")])
    landing, root = _landing_table(spark, ["f1", "f2"]), f"{scratch}/lake"
    merge.merge_files(spark, lines.where("file_name = 'f1'"), landing, root)
    with monkeypatch.context() as stopped:
        stopped.setattr(merge, "_record", lambda *_: 1 / 0)  # stops after the rows were appended
        with pytest.raises(ZeroDivisionError):
            merge.merge_files(spark, lines, landing, root)
    assert [r["source_file"] for r in merge.current_silver(spark, root).collect()] == ["f1"]
    rerun = merge.merge_files(spark, lines, landing, root).collect()
    assert [(r["file_name"], r["inserted"], r["replaced"], r["rejected"]) for r in rerun] == [("f2", 1, 1, 0)]


def test_many_files_are_merged_by_one_job_with_the_rows_of_many(spark, scratch, monkeypatch):
    names = ["f1", "f2", "f3", "f4"]
    lines = lines_frame(spark, [line(review_id=f"R{k}", total_votes=str(i), file_name=n) for i, n in enumerate(names) for k in range(i, 5)])
    found = []
    for at_once, jobs in ((merge.LINES_AT_ONCE, 1), (7, 3)):  # files of 5, 4, 3 and 2 lines
        monkeypatch.setattr(merge, "LINES_AT_ONCE", at_once)
        root = f"{scratch}/lake-{at_once}"
        counts = merge.merge_files(spark, lines, _landing_table(spark, names), root).select("file_name", "inserted", "replaced", "rejected")
        assert len(os.listdir(f"{root}/changes/{merge.FIRST_GENERATION}")) == jobs
        silver = merge.current_silver(spark, root).select("review_id", "total_votes", "source_file")
        found.append((as_sorted(counts.collect()), as_sorted(silver.collect())))
    assert found[0] == found[1]
    assert found[0] == ([("f1", 5, 0, 0), ("f2", 0, 4, 0), ("f3", 0, 3, 0), ("f4", 0, 2, 0)],
                        [("R0", 0, "f1"), ("R1", 1, "f2"), ("R2", 2, "f3"), ("R3", 3, "f4"), ("R4", 3, "f4")])


def test_manifest_from_changes_equals_gold_and_compaction_changes_nothing(spark, scratch):
    landing, root = _landing_table(spark, ["f1", "f2", "f3"]), f"{scratch}/lake"
    deliveries = {
        "f3": [line(review_id="R1", star_rating="1"), line(review_id="R4", total_votes="")],
        "f1": [line(review_id="R1"), line(review_id="R2", star_rating="3"), line(review_id="R3", total_votes="")],
        "f2": [line(review_id="R2", review_body=" tiny "), line(review_id="R3", star_rating="2")],
    }  # f3 is merged before the files that arrived earlier
    for name, rows in deliveries.items():
        merge.merge_files(spark, lines_frame(spark, [r | {"file_name": name} for r in rows]), landing, root)
        at = dt.datetime(2024, 1, 2)
        kept = merge.refresh_manifest(spark, root, at).collect()
        assert as_sorted(kept) == as_sorted(quality.scored_manifest(merge.current_gold(spark, root), at).collect())
        before = sorted(map(str, merge.current_gold(spark, root).collect()))
        merge.compact(spark, root)
        assert sorted(map(str, merge.current_gold(spark, root).collect())) == before


def test_merge_reads_only_short_columns_of_the_history(spark, scratch):
    lines = lines_frame(spark, [line(review_id="R1", file_name="f1")])
    root = f"{scratch}/lake"
    merge.merge_files(spark, lines, _landing_table(spark, ["f1"]), root)
    read = []
    collect = type(lines).collect
    with pytest.MonkeyPatch.context() as watched:
        watched.setattr(type(lines), "collect", lambda df: read.append(df._jdf.queryExecution().toString()) or collect(df))
        merge.merge_files(spark, lines.withColumn("file_name", F.lit("f2")), _landing_table(spark, ["f1", "f2"]), root)
    history = [s for plan in read for s in plan.splitlines() if "FileScan" in s and "_in_gold" in s]
    assert history and not any("clean_text" in s or "review_body" in s for s in history)


def test_review_versions_equal_a_plain_walk_in_any_merge_order(spark, scratch):
    deliveries = [  # (file, arrival, review_id, votes, body); made up for the test
        ("f1", 1, "R1", "1", "first text here"), ("f1", 1, "R1", "3", "same file, more votes"), ("f1", 1, "R2", "0", "never changes"),
        ("f2", 2, "R1", "3", "same file, more votes"), ("f2", 2, "R2", "0", "never changes"), ("f2", 2, "R2", "0", "never changes"),
        ("f3", 3, "R1", "1", "first text here"), ("f3", 3, "R3", "", "no votes yet"),
        ("f0", None, "R3", "9", "arrival unknown"),
    ]
    expected, newest = [], {}
    for _, at, key, votes, body in sorted(deliveries, key=lambda d: (d[2], d[1] or 0, d[0], int(d[3] or -1))):
        value = (int(votes) if votes else None, body)
        if newest.get(key, (None,))[0] != value:
            version = newest[key][1] + 1 if key in newest else 1
            newest[key] = (value, version)
            expected.append((key, version, at, *value))
    landing = spark.createDataFrame([(n, dt.datetime(2015, 1, d)) for n, d in (("f1", 1), ("f2", 2), ("f3", 3))],
                                    "file_name string, arrived_at timestamp_ntz")
    root = f"{scratch}/lake"
    for names in (["f3"], ["f1", "f0"], ["f2"], ["f2", "f3"]):  # the last ones are merged again
        rows = [line(review_id=k, total_votes=v, review_body=b, file_name=f) for f, _, k, v, b in deliveries if f in names]
        merge.merge_files(spark, lines_frame(spark, rows), landing, root)
    found = merge.review_versions(spark, root).orderBy("review_id", "version").collect()
    assert [(r["review_id"], r["version"], r["valid_from"] and r["valid_from"].day, r["total_votes"], r["review_body"]) for r in found] == expected
    for r, after in zip(found, [*found[1:], None]):
        last = after is None or after["review_id"] != r["review_id"]
        assert (r["is_current"], r["valid_to"]) == (last, None if last else after["valid_from"])
    # The same tables show silver as of any date.
    then = {r["review_id"]: r["total_votes"] for r in merge.current_silver(spark, root, dt.datetime(2015, 1, 3)).collect()}
    assert then == {"R1": 3, "R2": 0, "R3": 9}
    same = snapshots.vocabulary_changes(merge.gold_snapshots(spark, root, dt.datetime(2016, 1, 1))).collect()
    assert same and {(r["status"], r["count_change"]) for r in same} == {("kept", 0)}
    assert snapshots.row_changes(merge.gold_snapshots(spark, root, dt.datetime(2016, 1, 1))).collect() == []


def test_repaired_lines_take_the_place_of_their_own_file(spark, scratch):
    # All lines are made up for the test.
    lines = lines_frame(spark, [
        line(review_id="R1", file_name="f1", star_rating=" 2.0", total_votes="9"), line(review_id="R1", file_name="f2", star_rating="5"),
        line(review_id="R2", file_name="f1", total_votes="1", star_rating="1"), line(review_id="R2", file_name="f1", total_votes="2", star_rating="2.00"),
        line(review_id="R2", file_name="f1", total_votes="2", star_rating="3."), line(review_id="R2", file_name="f1", total_votes="3", star_rating="4"),
        line(review_id="R3", file_name="f2", review_date="2014/02/28 "), line(review_id="R4", file_name="f2", review_date="30/02/2014"),
        line(review_id="R5", file_name="f2", star_rating="4"), line(review_id="R5", file_name="f2", star_rating="4.0"),
        line(review_id="R6", file_name="f2", star_rating="4.0", product_id=""), line(review_id="R7", file_name="f2", star_rating=""),
    ])
    landing, root = _landing_table(spark, ["f1", "f2"]), f"{scratch}/lake"
    merge.merge_files(spark, lines, landing, root)
    repair.quarantine_lines(spark, lines, root)
    assert repair.reload_repaired(spark, landing, root) == 3
    silver = {r["review_id"]: (r["star_rating"], str(r["review_date"]), r["source_file"], r["repaired"])
              for r in merge.current_silver_with_repairs(spark, root).collect()}
    assert silver == {"R1": (5, "2015-01-01", "f2", False), "R2": (4, "2015-01-01", "f1", False),
                      "R3": (5, "2014-02-28", "f2", True), "R5": (4, "2015-01-01", "f2", False)}
    left = {(r["review_id"], r["star_rating"]): r["reasons"] for r in read_layer(spark, root, "quarantine").collect()}
    assert left == {("R2", "3."): ["star_rating invalid"], ("R4", "5"): ["review_date invalid"],
                    ("R6", "4.0"): ["product_id missing", "star_rating invalid"], ("R7", ""): ["star_rating missing"]}
    versions = merge.review_versions(spark, root).orderBy("review_id", "version")
    assert [r["star_rating"] for r in versions.where("review_id = 'R2'").collect()] == [1, 2, 4]
    at = dt.datetime(2024, 1, 2)
    assert as_sorted(merge.refresh_manifest(spark, root, at).collect()) == as_sorted(quality.scored_manifest(merge.current_gold(spark, root), at).collect())
    # The same lines again, as after a stop before the quarantine was rewritten, change nothing.
    repair.quarantine_lines(spark, lines, root)
    assert repair.reload_repaired(spark, landing, root) == 0
    assert versions.count() == merge.review_versions(spark, root).count() == 7
