"""Reference SQL (DuckDB dialect) stating what each dataset returns.

Each constant is a query over the raw tables, registered as views named
``leads``, ``conversions`` and ``feed_files``, and over the resolved datasets
named in ``RESOLVED``.  They are written
independently of the Spark plans - regular-expression trimming, distinct
counts, ranking windows, brute-force joins - so the test suite can compare the
two formulations row for row.  ``QUERIES`` maps dataset names to their SQL.
"""

import re

from leadline.plans.sql.core import QUERIES as _CORE
from leadline.plans.sql.profiling import QUERIES as _PROFILING
from leadline.plans.sql.quality import QUERIES as _QUALITY
from leadline.plans.sql.reports import QUERIES as _REPORTS

# Datasets that some queries read beside the raw tables.
RESOLVED = ("canonical", "lead_mart", "customer")

QUERIES = {**_CORE, **_PROFILING, **_QUALITY, **_REPORTS}

# Queries that the raw tables alone can answer.
RAW_QUERIES = {name: sql for name, sql in QUERIES.items()
               if not re.search(rf"\b({'|'.join(RESOLVED)})\b", sql)}
