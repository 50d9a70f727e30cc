"""flatspark: flat-file intake on Spark.

Fixed-width and delimited files are read, converted, pseudonymized and generated
as ordinary DataFrame plans built from Spark's own column expressions, so the
work is planned by Catalyst, runs in whole-stage code generation and scales with
the cluster.

Sub-packages:

* ``functions`` - column expressions (whitespace, padding, charsets, CSV
  quoting and splitting, SHA-256 pseudonyms, deterministic random draws).
* ``sources`` - readers and writers for fixed-width and CSV files, the landing
  tables and the shared work folder.
* ``operators`` - DataFrame-to-DataFrame building blocks (layout checks,
  line decoding, field slicing, people record parsing, person merges).
* ``plans`` - the jobs a data team runs, one function per job.
* ``streaming`` - incremental versions of the intake jobs.
"""

__version__ = "0.1.0"
