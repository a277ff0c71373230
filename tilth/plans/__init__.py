"""Job and report definitions.

Each module contains DataFrame transformations and job entry points. An entry point takes
``(spark, data_dir)``, runs one job on a directory of input tables and returns the result. A ``.sql`` file
named after an entry point is an independent specification of the same result; see ``tilth.specs``.
"""
