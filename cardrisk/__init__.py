"""cardrisk: card-payment fraud analytics on Apache Spark.

The library turns raw card-transaction loads into a published feature table,
derives hourly, daily and per-card risk reports, trains and compares fraud
classifiers with Spark MLlib, scores new transaction requests, and keeps the
same results current from streams.  Every step is a DataFrame operator that
runs distributed; nothing is collected to the driver except bounded
statistics (a handful of numbers per column or per partition).

Packages:

* ``cardrisk.functions`` - scalar column expressions (time, text, rounding).
* ``cardrisk.sources``   - readers and writers (tables, landed CSV lines, sinks).
* ``cardrisk.operators`` - DataFrame -> DataFrame operators (cleaning, features,
  reports, correlation, sampling, models, metrics, scoring, approximations).
* ``cardrisk.plans``     - whole jobs composed from operators, one function per
  named job taking ``(spark, data_dir)``.
* ``cardrisk.streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
