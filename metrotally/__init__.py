"""metrotally: Spark jobs that prepare and analyse subway ridership data.

The package turns raw ridership exports (yearly CSV files with one count
column per hour band) and station-coordinate uploads (CP949 CSV files mapped
column by column) into clean, partitioned tables, and runs the analyses and
map exports built on them.  Everything is expressed with DataFrame
operations so that Spark plans, partitions and distributes the work.

Sub-packages:

* ``functions`` - column expressions (cleaning, lenient numbers, dates, CSV fields).
* ``sources``   - readers for the raw tables, CSV lines and uploaded files.
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, unpivot,
  gap-free numbering, joins, aggregates, sketches, models).
* ``plans``     - complete jobs taking ``(spark, source_dir)``; each reads the
  raw tables from ``source_dir`` and returns its result as a DataFrame.
* ``streaming`` - Structured Streaming ingestion and running totals.
"""

__all__ = ["bands"]
