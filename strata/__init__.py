"""strata: operational data turned into analytical tables on Apache Spark.

The package is organised by what each part does:

- ``sources``    reading tables, bookmarks, layered (bronze/silver/gold) storage,
                 versioned tables with commit markers, JDBC scans.
- ``functions``  Column expressions shared by the jobs (names, times, JSON, log positions).
- ``operators``  DataFrame -> DataFrame transforms: retail orders, film rentals,
                 table rules, alarms and change data capture.
- ``plans``      end-to-end jobs that read a folder of tables and return a result,
                 plus the SQL that states each result independently.
- ``streaming``  Structured Streaming forms of the alarm ingest and the replica.
"""

__version__ = "0.1.0"
