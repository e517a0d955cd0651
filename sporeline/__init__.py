"""sporeline: specimen-classification data work as Spark jobs.

The package reads raw specimen tables, profiles and cleans them, fits
reusable feature transforms, makes reproducible splits, trains MLlib
classifiers, scores batches and streams, evaluates logged predictions
and watches for data drift.  Every step is a DataFrame operation that
runs distributed; only small fitted state (statistics, vocabularies,
cut points) ever reaches the Spark driver.

Sub-packages:
    sources    - reading and writing tables, CSV uploads, JSON request bodies
    functions  - column-level helpers (key hash, text tokens, running sums, KS)
    operators  - DataFrame operators and fitted transforms
    plans      - composed jobs: preparation recipes, training runs, reports
    streaming  - Structured Streaming jobs over the prediction log
"""

__version__ = "0.1.0"
