"""Merging delivered files into silver and gold by review_id, with every version kept.

All deliveries live in one append-only change table.  Every merged file appends its distinct valid
rows, tagged with the delivery order: arrival time, file name, part of the file, and place among the
file's rows for the key.  A row also holds its cleaned text and label, unless gold's rules reject it.
Silver and gold are the newest row of each key in that order, now or as of any past date.  So

* a re-delivered review replaces the earlier one, whatever order files are merged in, and an
  invalid row neither inserts nor replaces;
* the versions of a review and their periods of validity can be read off the same table;
* a merge writes its own files' rows and no others.  Files are written together, up to a number of lines,
  and recorded once their rows are written.  Only recorded files are visible, so a merge that stops halfway shows
  nothing of the files it was at, and its rerun goes on at the first of them;
* what files changed is counted once for all files of a merge, from short columns of the history.
  Gold's totals are added up from those counts, so the manifest never reads gold.

Lines that were rejected and then corrected are merged by `merge_repaired_lines` at the place they would
have had in their own files.

`compact` rewrites the table into few large files.  Nothing is deleted or changed in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.config import BRONZE_COLUMNS, FILE_NAME, GOLD_COLUMNS, RAW_COLUMNS
from reviewlake.functions.labels import label_from_rating
from reviewlake.functions.text import clean_text
from reviewlake.operators.conform import truncate_rating, usable_text
from reviewlake.operators.quality import manifest_of_counts
from reviewlake.plans.layers import valid_silver_rows
from reviewlake.session import new_work_dir
from reviewlake.sources.landing import type_lines
from reviewlake.sources.layers import utc_now

SILVER_COLUMNS = BRONZE_COLUMNS  # names; silver types differ from bronze
VALUES = [c for c in RAW_COLUMNS if c != "review_id"]
# Names the part of a delivery that a line came in; a delivery merged whole is its own part.
PART = "_part"
# Delivery order.  _place orders different rows of one file for a key: by votes, then the other columns.
ORDER = ["_arrived_at", "_file_name", PART, "_place"]
WITHIN_FILE = ["total_votes", *(c for c in VALUES if c != "total_votes")]
# Tells the rows of a recorded merge from those of an attempt that was stopped.
ATTEMPT = "_attempt"
# Whether a row's line was rejected as delivered and merged after its repair.
REPAIRED = "_repaired"
# Stands for the file name where merged files are listed, once for each merge of repaired lines.
REPAIRS = "(repaired lines)"
FIRST_GENERATION = "first"
# Lines of consecutive files that are merged by one job; a larger file has a job of its own.
LINES_AT_ONCE = 5_000_000

_FILE_KEY = ["file_name", "part"]
_FILES = "file_name string, part string, arrived_at timestamp_ntz, merged_at timestamp, sequence bigint, lines bigint, attempt string"
_COUNTS = (
    "file_name string, part string, inserted bigint, replaced bigint, rejected bigint, "
    "label_changes map<string,bigint>, null_changes bigint"
)
_GENERATIONS = "generation string, created_at timestamp"


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at a path; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _recorded(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, f"{root}/merged_files", _FILES)


def _counted(spark: SparkSession, root: str) -> DataFrame:
    # A count that was repeated after a stop is the same again.
    return _written(spark, f"{root}/merge_counts", _COUNTS).dropDuplicates(_FILE_KEY)


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per merged part of a delivery, with the keys it inserted and replaced and the lines it rejected."""
    return _recorded(spark, root).join(_counted(spark, root), _FILE_KEY, "left")


def _changes_path(spark: SparkSession, root: str) -> str:
    newest = _written(spark, f"{root}/generations", _GENERATIONS).orderBy(F.col("created_at").desc(), "generation").first()
    return f"{root}/changes/{newest['generation'] if newest else FIRST_GENERATION}"


def recorded_changes(spark: SparkSession, root: str) -> DataFrame:
    """The distinct valid rows of every merged file; a file whose merge hasn't finished is left out."""
    done = _recorded(spark, root).select(F.col("attempt").alias(ATTEMPT))
    try:
        return spark.read.parquet(_changes_path(spark, root)).drop("batch").join(done, ATTEMPT, "left_semi")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no file has been merged under {root}") from error
        raise


def arrived_before(as_of: dt.datetime) -> Column:
    """Whether a row's file arrived before a date; one without a known arrival counts as first."""
    return F.coalesce(F.col("_arrived_at") < F.lit(as_of).cast("timestamp_ntz"), F.lit(True))


def _newest(spark: SparkSession, root: str, columns: list[str], as_of: dt.datetime | None) -> DataFrame:
    """These columns of each key's newest row."""
    changes = recorded_changes(spark, root)
    if as_of is not None:
        changes = changes.where(arrived_before(as_of))
    row = F.struct(*(c for c in columns if c != "review_id"))
    picked = changes.groupBy("review_id").agg(F.max(F.struct(*ORDER, row.alias("row"))).alias("_v"))
    return picked.select("review_id", "_v.row.*").select(*columns)


def current_silver(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Silver after all merged files, or after those that arrived before a date: one row per review_id."""
    return _newest(spark, root, SILVER_COLUMNS, as_of)


def current_silver_with_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Silver after all merges, with a column that tells whether a row's line was repaired."""
    return _newest(spark, root, [*SILVER_COLUMNS, REPAIRED], None).withColumnRenamed(REPAIRED, "repaired")


def current_gold(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Gold after all merged files, or after those that arrived before a date.

    It holds the keys whose newest silver row passes gold's rules.
    """
    newest = _newest(spark, root, [*GOLD_COLUMNS, "_in_gold"], as_of)
    return newest.where("_in_gold").withColumn("star_rating", truncate_rating()).select(*GOLD_COLUMNS)


def gold_snapshots(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """Gold as of a date beside gold now, from one pass over the changes.

    (review_id, before, after): the other gold columns as a struct, null where gold lacks the review.
    """
    values = [truncate_rating().alias(c) if c == "star_rating" else F.col(c) for c in GOLD_COLUMNS if c != "review_id"]
    version = F.struct(*ORDER, F.when(F.col("_in_gold"), F.struct(*values)).alias("row"))
    both = recorded_changes(spark, root).groupBy("review_id").agg(
        F.max(F.when(arrived_before(as_of), version)).alias("before"), F.max(version).alias("after"))
    found = both.select("review_id", F.col("before.row").alias("before"), F.col("after.row").alias("after"))
    return found.where(F.col("before").isNotNull() | F.col("after").isNotNull())


def review_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every review: version from 1, valid_from, valid_to, is_current, typed values.

    A version starts where a delivery differs from the one before it in any review column, so equal
    re-deliveries start none.  It is valid from the arrival of its file to that of the next version's.
    Files may have been merged in any order.
    """
    delivered = Window.partitionBy("review_id").orderBy(*ORDER)
    row = F.struct(*VALUES)
    starts = recorded_changes(spark, root).withColumn("_repeats", row.eqNullSafe(F.lag(row).over(delivered))).where("NOT _repeats")
    following = F.lead(F.struct("_arrived_at")).over(delivered)
    return starts.select(
        "review_id", F.row_number().over(delivered).alias("version"), F.col("_arrived_at").alias("valid_from"),
        following["_arrived_at"].alias("valid_to"), following.isNull().alias("is_current"), *VALUES)


def _with_gold(silver: DataFrame) -> DataFrame:
    """Adds gold's text and label to silver rows, null where gold's rules reject the row."""
    rating = truncate_rating()
    marked = silver.withColumn("_in_gold", F.coalesce(usable_text() & rating.between(1, 5), F.lit(False)))
    return marked.withColumns({
        "clean_text": F.when(F.col("_in_gold"), clean_text("review_body")),
        "sentiment_label": F.when(F.col("_in_gold"), label_from_rating(rating)),
    })


def _append_changes(lines: DataFrame, path: str, merged_at: dt.datetime) -> None:
    """Writes the distinct valid rows of each part of the deliveries; _rows tells how often each was delivered."""
    delivery = ["_arrived_at", "_file_name", PART, ATTEMPT]
    typed = type_lines(lines, ["_arrived_at", F.col(FILE_NAME).alias("_file_name"), PART, ATTEMPT])
    rows = valid_silver_rows(typed).groupBy(*RAW_COLUMNS, *delivery).agg(F.count(F.lit(1)).alias("_rows"))
    # Fractions leave room for lines that are repaired later.
    place = F.row_number().over(Window.partitionBy("review_id", "_file_name", PART).orderBy(*WITHIN_FILE)).cast("double")
    tagged = rows.withColumns({
        "ingestion_timestamp": F.lit(merged_at).cast("timestamp"), "source_file": F.col("_file_name"), "_place": place,
        REPAIRED: F.lit(False),
    })
    _with_gold(tagged).write.parquet(path)


def _described(spark: SparkSession, files: list[dict]) -> DataFrame:
    """One row for each merged part: file_name, part, arrived_at, sequence, lines, attempt."""
    names = ("file_name", "part", "arrived_at", "sequence", "lines", "attempt")
    table = pa.table({"arrived_at": pa.array([f["arrived_at"] for f in files], pa.string())} | {k: [f[k] for f in files] for k in names if k != "arrived_at"})
    return spark.createDataFrame(table).select(*names).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))


def _record(spark: SparkSession, files: list[dict], root: str, merged_at: dt.datetime) -> None:
    """Publishes the rows of merged parts, all at once."""
    rows = _described(spark, files).withColumn("merged_at", F.lit(merged_at).cast("timestamp"))
    rows.coalesce(1).write.mode("append").parquet(f"{root}/merged_files")


def _count_changes(spark: SparkSession, root: str) -> None:
    """Counts what each merged part changed at the time of its merge, for those not counted yet.

    Keys are counted by what gold held for them before and after, which takes few values, so a few
    rows for each part reach the driver.
    """
    files = _recorded(spark, root)
    open_files = files.join(_counted(spark, root), _FILE_KEY, "left_anti").select(*_FILE_KEY, "sequence", "lines").collect()
    if not open_files:
        return
    first = min(f["sequence"] for f in open_files)
    merges = files.select(F.col("attempt").alias(ATTEMPT), "sequence")
    nulls = sum((F.col(c).isNull().cast("int") for c in GOLD_COLUMNS), F.lit(0))
    held = F.when(F.col("_in_gold"), F.struct(F.col("sentiment_label").alias("label"), nulls.alias("nulls")))
    # Whether the text is null needs no text: gold's rules demand one.
    short = recorded_changes(spark, root).withColumn("clean_text", F.lit("")).select(
        "review_id", ATTEMPT, F.struct(*ORDER, held.alias("held")).alias("version"), "_rows")
    merged = short.join(merges, ATTEMPT)
    if first > 1:
        merged = merged.join(merged.where(F.col("sequence") >= first).select("review_id").distinct(), "review_id", "left_semi")
    steps = merged.groupBy("review_id", "sequence").agg(F.max("version").alias("new"), F.sum("_rows").alias("rows"))
    earlier = Window.partitionBy("review_id").orderBy("sequence").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        steps.withColumn("old", F.max("new").over(earlier)).where(F.col("sequence") >= first)
        .groupBy("sequence", F.col("old").isNotNull().alias("known"), F.col("old.held").alias("was"), F.greatest("new", "old")["held"].alias("now"))
        .agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows")).collect()
    )
    of_merge = defaultdict(list)
    for r in found:
        of_merge[r["sequence"]].append(r)
    counts = []
    for f in open_files:
        groups, labels, null_changes = of_merge[f["sequence"]], Counter(), 0
        for r in groups:
            for state, sign in ((r["was"], -1), (r["now"], 1)):
                if state is not None:
                    labels[state["label"]] += sign * r["keys"]
                    null_changes += sign * r["keys"] * state["nulls"]
        keys = {known: sum(r["keys"] for r in groups if r["known"] == known) for known in (False, True)}
        rejected = f["lines"] - sum(r["rows"] for r in groups)
        counts.append((f["file_name"], f["part"], keys[False], keys[True], rejected, dict(labels), null_changes))
    spark.createDataFrame(counts, _COUNTS).coalesce(1).write.mode("append").parquet(f"{root}/merge_counts")


def _groups(files: list[dict]) -> list[list[dict]]:
    """Consecutive files that are merged together."""
    groups, lines = [], LINES_AT_ONCE
    for f in files:
        if lines + f["lines"] > LINES_AT_ONCE:
            groups.append([])
            lines = 0
        groups[-1].append(f)
        lines += f["lines"]
    return groups


def _sorted_by_group(lines: DataFrame) -> DataFrame:
    """The lines written out with a folder for each group, so that a merge reads only its own."""
    path = new_work_dir(lines.sparkSession, "pending-lines")
    lines.write.partitionBy("_group").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def merge_files(spark: SparkSession, lines: DataFrame, landing: DataFrame, root: str,
                merged_at: dt.datetime | None = None, arrival_required: bool = False) -> DataFrame:
    """Merges the delivered lines of one or more files into silver and gold under root.

    ``lines`` are delivered lines (text fields plus file_name); ``landing`` gives each file's
    arrived_at.  Files are merged in order of arrival, then name, and those already
    recorded are skipped.  Returns the counts of this call's files (file_name, arrived_at,
    merged_at, inserted, replaced, rejected, ...), which the merge keeps.  Lines of a delivery that
    lands in several parts name theirs in ``_part``; each part is merged by itself.  A file without
    an arrival time counts as arrived first, or is an error if ``arrival_required``.
    """
    merged_at = merged_at or utc_now()
    lines = lines if PART in lines.columns else lines.withColumn(PART, F.col(FILE_NAME))
    arrivals = landing.groupBy(FILE_NAME).agg(F.min("arrived_at").cast("timestamp_ntz").cast("string").alias("arrived_at"))
    done = _recorded(spark, root)
    pending = (
        lines.groupBy(FILE_NAME, PART).agg(F.count(F.lit(1)).alias("lines")).join(arrivals, FILE_NAME, "left")
        .join(done.select(FILE_NAME, F.col("part").alias(PART)), [FILE_NAME, PART], "left_anti")
    )
    # One row per delivered file reaches the driver, never its lines.
    order = (F.col("arrived_at").cast("timestamp_ntz"), FILE_NAME, PART)
    files = [r.asDict() for r in pending.withColumn("part", F.col(PART)).orderBy(*order).collect()]
    if arrival_required and (absent := [f["file_name"] for f in files if f["arrived_at"] is None]):
        raise ValueError(f"no arrival time for {absent[:5]}")
    merges = done.agg(F.max("sequence")).first()[0] or 0
    groups = _groups(files)
    for i, f in enumerate(files):
        f |= {"sequence": merges + i + 1, "attempt": uuid.uuid4().hex}
    if files:
        group_of = pa.table({ATTEMPT: [f["attempt"] for f in files], "_group": [k for k, group in enumerate(groups) for _ in group]})
        named = _described(spark, files).select(
            F.col("file_name").alias(FILE_NAME), F.col("part").alias(PART), F.col("arrived_at").alias("_arrived_at"), F.col("attempt").alias(ATTEMPT))
        # One short row per file.
        lines = lines.join(F.broadcast(named.join(spark.createDataFrame(group_of), ATTEMPT)), [FILE_NAME, PART])
        lines = _sorted_by_group(lines) if len(groups) > 1 else lines
    changes = _changes_path(spark, root)
    for k, group in enumerate(groups):
        _append_changes(lines.where(F.col("_group") == k), f"{changes}/batch={uuid.uuid4().hex}", merged_at)
        _record(spark, group, root, merged_at)
    _count_changes(spark, root)
    return merged_files(spark, root).where(F.col("merged_at") == F.lit(merged_at).cast("timestamp"))


def _between_known_rows(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Gives new rows of merged files their places among the rows that the files already have.

    A row that equals one of its file's is left out.
    """
    file = ["_arrived_at", "_file_name", PART]
    keys = ["review_id", "_file_name", PART]
    known = recorded_changes(spark, root).select(*RAW_COLUMNS, *file, "_place").join(rows.select(*keys).distinct(), keys, "left_semi")
    both = known.unionByName(rows, allowMissingColumns=True).groupBy(*RAW_COLUMNS, *file).agg(
        F.max("_place").alias("_known"), F.max("_rows").alias("_rows"))
    within = Window.partitionBy(*keys).orderBy(*WITHIN_FILE)
    before = F.last("_known", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("_known", ignorenulls=True).over(within.rowsBetween(0, Window.unboundedFollowing))
    new = both.withColumns({"_before": F.coalesce(before, F.lit(0.0)), "_after": after}).where("_known IS NULL")
    gap = Window.partitionBy(*keys, "_before")
    step = F.row_number().over(gap.orderBy(*WITHIN_FILE)) / (F.count(F.lit(1)).over(gap) + 1)
    width = F.coalesce(F.col("_after") - F.col("_before"), F.lit(1.0))
    return new.withColumn("_place", F.col("_before") + width * step).drop("_known", "_before", "_after")


def merge_repaired_lines(spark: SparkSession, lines: DataFrame, landing: DataFrame, root: str,
                         merged_at: dt.datetime | None = None) -> int:
    """Merges corrected lines of files merged before, as if they had been delivered so; returns how many were new.

    A line takes its place in the order of deliveries by its own file, so it never replaces a newer
    delivery.  Lines that silver still rejects, and those merged already, change nothing.
    """
    merged_at, attempt = merged_at or utc_now(), uuid.uuid4().hex
    lines = lines if PART in lines.columns else lines.withColumn(PART, F.col(FILE_NAME))
    arrivals = landing.groupBy(FILE_NAME).agg(F.min("arrived_at").cast("timestamp_ntz").alias("_arrived_at"))
    typed = valid_silver_rows(type_lines(lines.join(arrivals, FILE_NAME, "left"), ["_arrived_at", F.col(FILE_NAME).alias("_file_name"), PART]))
    rows = typed.groupBy(*RAW_COLUMNS, "_arrived_at", "_file_name", PART).agg(F.count(F.lit(1)).alias("_rows"))
    tagged = _with_gold(_between_known_rows(spark, rows, root).withColumns({
        "ingestion_timestamp": F.lit(merged_at).cast("timestamp"), "source_file": F.col("_file_name"),
        ATTEMPT: F.lit(attempt), REPAIRED: F.lit(True),
    }))
    path = f"{_changes_path(spark, root)}/batch={attempt}"
    tagged.write.parquet(path)
    added = spark.read.schema(tagged.schema).parquet(path).agg(F.sum("_rows")).first()[0] or 0
    if added:
        sequence = (_recorded(spark, root).agg(F.max("sequence")).first()[0] or 0) + 1
        merge = {"file_name": REPAIRS, "part": attempt, "arrived_at": None, "sequence": sequence, "lines": added, "attempt": attempt}
        _record(spark, [merge], root, merged_at)
        _count_changes(spark, root)
    return added


def refresh_manifest(spark: SparkSession, root: str, created_at: dt.datetime | None = None) -> DataFrame:
    """Appends the current gold manifest with its quality scores to the manifest table; returns it.

    It is added up from the counts of the merged files.
    """
    log = _counted(spark, root)
    counts = log.select(F.explode("label_changes").alias("sentiment_label", "reviews")).groupBy("sentiment_label").agg(
        F.sum("reviews").alias("reviews")).where("reviews > 0")
    nulls = log.agg(F.coalesce(F.sum("null_changes"), F.lit(0))).first()[0]
    current = manifest_of_counts(counts, nulls, len(GOLD_COLUMNS), created_at or utc_now())
    current.write.mode("append").parquet(f"{root}/gold_manifests")
    return current


def compact(spark: SparkSession, root: str) -> None:
    """Starts a new generation of the change table: the same rows in few large files, by review_id.

    Run it between merges.  The new generation counts once it is written; older ones stay on disk
    for readers that have begun, until whoever owns the folder removes them.
    """
    generation = uuid.uuid4().hex[:12]
    recorded_changes(spark, root).repartition("review_id").write.parquet(f"{root}/changes/{generation}/batch=compacted")
    spark.createDataFrame([(generation, utc_now())], _GENERATIONS).coalesce(1).write.mode("append").parquet(f"{root}/generations")
