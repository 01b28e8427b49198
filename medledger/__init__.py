"""medledger: a hospital billing warehouse built on Spark DataFrames.

The package reads patient snapshots, transaction extracts, claim files and
lookups of two hospital billing systems, conforms and cleans them, keeps
patient history as a type 2 slowly changing dimension, assembles a star
schema with dense surrogate keys, checks referential integrity and business
rules, and writes partitioned, sorted tables.

Layout:

* ``functions`` - column expressions (text, dates, money, keys).
* ``sources`` / ``sinks`` - reading landing tables, claim files, stored
  tables, and writing warehouse tables.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans`` - the jobs: one function per report or table, taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
