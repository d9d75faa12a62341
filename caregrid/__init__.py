"""caregrid: a Spark-native engine for building and searching a directory of
addiction-treatment providers.

The package turns public provider-registry extracts, landed web fetches, saved
model outputs and agent hook logs into clean prospect, enrichment and directory
tables, and answers faceted and geographic searches over the directory. Every
job is a DataFrame plan (or a Structured Streaming query) so that it scales out
with the cluster.

Layout:

* ``functions``  - column expressions (cleaning, dates, URLs, distances).
* ``sources``    - table readers and writers (Parquet, CSV, JSON, archives, stages).
* ``operators``  - DataFrame-to-DataFrame operators, one module per domain.
* ``plans``      - whole jobs that read a table folder and compose operators.
* ``streaming``  - incremental versions of the ingest, change and event jobs.
"""

__version__ = "0.1.0"
