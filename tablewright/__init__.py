"""tablewright: relational and document data work on Spark DataFrames.

The package is a set of plain functions over ``DataFrame`` and ``Column``:

* ``functions``  – column expressions with T-SQL value semantics (truncating
  integer division, NULL-skipping concatenation, collation keys, seeded
  GUIDs, strict JSON parsing, XML escaping).
* ``sources``    – table loading, literal paths, external tables, catalog
  inventories.
* ``operators``  – reusable DataFrame operators (current versions of keyed
  rows, gap-free numbering, top-n, checks, schema comparison, document
  shredding and XML publishing, generators).
* ``plans``      – complete jobs over a folder of tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming``  – Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
