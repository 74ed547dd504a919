"""Statistics of a text that tell prose from junk, computed inside each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.columns import bound, words

SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 5


def count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    return bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a five-word window found twice or more, first ones included."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = bound(placed, lambda s: F.filter(
            s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
        ))
        starts = F.sort_array(F.transform(twins, lambda x: x["i"]))
        # Windows overlap: each start adds the words up to the next start, five at most.
        return bound(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x,
        ))

    def windows_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    found = bound(bound(hashes, windows_of), lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), covered(x)).otherwise(0))
    return F.when(F.size(tokens) > WINDOW, found).otherwise(0).cast("long")


def with_statistics(docs: DataFrame, text: Column, name: str = "stats") -> DataFrame:
    """Adds one struct with the counts below; a null text counts as an empty one.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words as the quality rules define
    them, and for learning also n_chars, n_capitals (A-Z), n_signs (neither letter, digit nor
    white space) and n_distinct_words.
    """
    whole = docs.withColumns({"_text": F.coalesce(text, F.lit("")), "_words": words(text)})
    t, w = F.col("_text"), F.col("_words")
    return whole.withColumn(name, F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count_of(t, SYMBOLS).alias("n_symbols"),
        repeated_lines(t).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        F.char_length(t).cast("long").alias("n_chars"),
        count_of(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        count_of(t, "!?.,;:-_=+/\\'\"()[]{}#*$%&|<>@^~`").alias("n_signs"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
    )).drop("_text", "_words")
