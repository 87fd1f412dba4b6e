"""shelfwise: book catalog and review analytics as Spark DataFrame jobs.

The package turns a book catalog and its reader reviews into rating
histograms, yearly and per-decade averages, per-language summaries and
rankings of popular and well-reviewed books.  Every report is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so
the same code runs on a laptop session or a large cluster.

Sub-packages:

* ``functions`` - column expressions (trimming, number parsing, rounding,
  CSV field splitting, exact means).
* ``operators`` - reusable relational steps (lookups with defaults,
  de-duplication, top-k, data-quality profiles, sampling).
* ``sources``   - reading raw export lines and CSV files, typed loads and
  delimited writers.
* ``plans``     - the reports, cross checks and end-to-end batch jobs.
* ``streaming`` - incremental and Structured Streaming versions.
"""

__version__ = "0.1.0"
