"""Ready-to-run jobs over a folder of review tables.

Each job is a function of (spark, tables_dir) returning a DataFrame.  ``tables_dir``
holds the Parquet tables raw_reviews (delivered lines, fields as text, plus
file_name), landing_files, experiment_runs and model_variants.  Jobs that only read
build their answer lazily from those tables; jobs that write (layers, models, run
log) write under a fresh folder below the session's checkpoint folder.
"""
