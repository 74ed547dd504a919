"""Compact document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once.  The top bits of a hash choose one of `BINS` bins, and
each bin keeps its smallest hash.  An empty bin copies a filled one, found by probing bins in a
pseudo-random order that is the same for all documents.  Of each bin only four bits are stored,
as one hex digit, so some digits agree by chance; `likeness` corrects for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.columns import bound, words

SHINGLE = 5
BINS = 256
DIGITS = "0123456789abcdef"
#: Every bin gets this hash besides its own: the largest, which marks it as empty.
REST = (1 << 56) - 1
#: Probes that an empty bin makes before the document is looked at again.
TURN = 16


def _constant(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _empty_hashes() -> list[int]:
    """The largest hash of each bin, as signed longs."""
    return [((b << 56) | REST) - (1 << 64 if b >= 128 else 0) for b in range(BINS)]


def _fill_empty(bins: Column) -> Column:
    """Gives each empty (null) bin the value of the first filled bin that it probes.

    Bin i tries start_i + step_i * attempt; steps are odd, so 256 attempts try every bin once.
    """
    mixed = [((i + 1) * 0x9E3779B97F4A7C15) % (1 << 64) for i in range(BINS)]
    starts, steps = _constant([m >> 56 for m in mixed]), _constant([m >> 40 & 0xFF | 1 for m in mixed])

    def probed(i: Column, attempt: Column) -> Column:
        return F.get(bins, ((F.get(starts, i) + F.get(steps, i) * attempt) % BINS).cast("int"))

    def fill(state: Column, turn: Column) -> Column:
        full = F.transform(state["bins"], lambda v, i: F.coalesce(v, *(probed(i, turn * TURN + k) for k in range(TURN))))
        return bound(full, checked)

    checked = lambda x: F.struct(x.alias("bins"), F.exists(x, lambda v: v.isNull()).alias("gaps"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS // TURN - 1)), checked(bins),
        lambda state, turn: F.when(state["gaps"], fill(state, turn)).otherwise(state),
        lambda state: state["bins"],
    )


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of a text column: one hex digit per bin.

    A text of fewer than five words is one shingle, also when it is null or has no word.
    """
    hashed = docs.withColumn("_h", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
    h = F.col("_h")
    starts = F.sequence(F.lit(0), F.size(h) - SHINGLE)
    shingles = F.when(
        F.size(h) >= SHINGLE, F.transform(starts, lambda i: F.xxhash64(*(h[i + k] for k in range(SHINGLE))))
    ).otherwise(F.array(F.xxhash64(h)))
    ordered = hashed.withColumn("_s", F.sort_array(F.concat(shingles, _constant(_empty_hashes()))))
    s, bin_of = F.col("_s"), lambda x: F.shiftright(x, 56)
    least = F.filter(s, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(s, i - 1))))
    binned = ordered.withColumn("_b", F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(REST)) < REST, x)))
    # The digit depends on the bin too, so copies of one hash do not all agree by chance.
    digit = lambda v, i: F.get(F.lit(list(DIGITS)), F.xxhash64(v, i).bitwiseAND(F.lit(15)).cast("int"))
    return binned.withColumn(name, F.array_join(F.transform(_fill_empty(F.col("_b")), digit), "")).drop("_h", "_s", "_b")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles of two fingerprints, from 0 to 1."""
    pairs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y)
    agree = F.size(F.filter(pairs, lambda same: same)) / BINS
    chance = 1 / len(DIGITS)
    return F.greatest((agree - chance) / (1 - chance), F.lit(0.0))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds next_<column>: its value in the row with the next doc_id; the last row gets the first's.

    Rows travel once, dealt by ranges of doc_id.  The row that opens a range is also sent to
    the range before it, which ends there.  Null ids come first; rows that repeat an id follow
    each other in the order of the named columns.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select(key.alias("k")).agg(
        F.min("k"), F.percentile_approx("k", [i / ranges for i in range(ranges)], 10 * ranges)
    ).first()
    opening = sorted({found[0], *(found[1] or [])}) if found[0] is not None else [0]
    own = F.size(F.filter(F.lit(opening), lambda start: start <= F.col("_key"))) - 1
    before = F.pmod(F.col("_range") - 1, F.lit(len(opening)))
    places = F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("lent"), F.lit(False).alias("wrapped")))
    lent = F.array(F.struct(before.alias("at"), F.lit(True).alias("lent"), (F.col("_range") == 0).alias("wrapped")))
    opens = F.array_contains(F.lit(opening), F.col("_key"))
    dealt = docs.withColumn("_key", key).withColumn("_range", own).withColumn(
        "_place", F.explode(F.when(opens, F.concat(places, lent)).otherwise(places))
    )
    order = Window.partitionBy("_place.at").orderBy("_place.wrapped", "_key", "_place.lent", *columns)
    nexts = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(nexts).where("not _place.lent").drop("_key", "_range", "_place")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every document, and again with its last quarter replaced.

    The last floor(n_chars / 4) characters give way to as many of the next document's first,
    or to all of them.  Returns doc_id, n_chars, edited_text, both fingerprints, and how near
    the first is to the edited text's and to the next document's.  Null texts count as empty.
    """
    texts = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "fingerprint")
    paired = with_next(texts, ["text", "fingerprint"]).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    start = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut)
    edited = paired.withColumn("edited_text", F.concat(start, F.substring("next_text", F.lit(1), cut))).drop("text", "next_text")
    return with_fingerprint(edited, "edited_text", "edited_fingerprint").select(
        "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
