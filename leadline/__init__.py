"""leadline: lead-to-contract conversion analytics on Apache Spark.

The package turns raw lead and contract exports into cleaned, deduplicated and
attributed datasets, conversion marts, data-quality reports and profiling
tables.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the whole job.

Sub-packages:

* ``functions`` - column expressions (trimming, parsing, rates, status policy).
* ``sources``   - fixed raw schemas, readers, sinks and atomic publishing.
* ``operators`` - reusable relational building blocks (merge, dedupe, as-of join).
* ``plans``     - the datasets themselves: staging, resolution, attribution,
  marts, profiling, quality checks and reports.
* ``streaming`` - Structured Streaming landing and incremental maintenance.
* ``jobs``      - one ``(spark, data_dir) -> DataFrame`` entry point per dataset.
"""

__version__ = "0.1.0"
