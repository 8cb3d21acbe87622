"""cellsmith: the data work behind notebook SQL, table, chart and single-value
cells, expressed as lazy Spark DataFrame jobs that run over whole tables.

Sub-packages:

* ``sources``   - file, frame, workbook and JDBC readers; source type normalisation
* ``functions`` - column expressions: lenient parsing, formatting, text, JSON, ids
* ``operators`` - filters, views, summaries, chart datasets, KPIs, profiling,
                  catalogs, file trees, loads, exports, snapshots, SQL cells
* ``plans``     - complete jobs over the workspace tables, one per report
* ``streaming`` - Structured Streaming monitors and ingestion
"""

import sys

from pyspark import cloudpickle

from cellsmith.session import build_session, use_utc

# Functions that run in Python workers (workbook readers and writers, the
# regex check of spec audits) are shipped with their code, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "use_utc"]
