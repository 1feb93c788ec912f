"""Spark jobs for an account-transaction feed: cleaning and loading, RFM scoring, reports.

Layout:

* ``config``     business rules (tokens, accepted values, thresholds, calendars) as fields
* ``schemas``    declared schemas of the landing, stored and reporting tables
* ``functions``  column expressions: missing tokens, white space, date/amount parsing, rounding
* ``sources``    reading the landing table, feed-file register, CSV feed files; table writes
* ``operators``  DataFrame -> DataFrame building blocks: cleansing, profiling, quantiles, RFM
                 scoring, constraints, reports
* ``plans``      the queries and jobs over a data folder, ``(spark, data_folder) -> DataFrame``,
                 and their reference SQL (``*_sql.py``)
* ``streaming``  Structured Streaming jobs over a landing folder
"""
