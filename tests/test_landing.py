import os

from reviewlake.config import RAW_COLUMNS
from reviewlake.sources.landing import read_landing_tsv, read_raw_reviews

HEADER = "\t".join(RAW_COLUMNS)


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER] + rows) + "\n")


def _row(review_id, body):
    # A made-up delivered line for the tests.
    return "\t".join(["US", "1", review_id, "PX1", "9", "T", "Books", "5", "0", "0", "N", "Y", "h", body,
                      "2015-01-01"])


def test_flat_landing_names_each_line_by_its_file(spark, scratch):
    folder = f"{scratch}/landing"
    _write(folder, "reviews_1.tsv", [_row("R1", "first body text")])
    _write(folder, "reviews_2.tsv", [_row("R2", "second body text"), _row("R3", "third body text")])
    got = {r["review_id"]: r["file_name"] for r in read_landing_tsv(spark, folder).collect()}
    assert got == {"R1": "reviews_1.tsv", "R2": "reviews_2.tsv", "R3": "reviews_2.tsv"}


def test_quoting_is_off_by_default_and_can_be_turned_on(spark, scratch):
    folder = f"{scratch}/landing"
    _write(folder, "reviews_q.tsv", [_row("R1", '"quoted start" then more'), _row("R2", '"a\tb"')])
    plain = {r["review_id"]: r["review_body"] for r in read_raw_reviews(spark, folder).collect()}
    assert plain["R1"] == '"quoted start" then more'
    assert plain["R2"] == '"a'  # the tab inside quotes splits the field when quoting is off
    quoted = {r["review_id"]: r["review_body"] for r in read_raw_reviews(spark, folder, quote='"').collect()}
    assert quoted["R2"] == "a\tb"
