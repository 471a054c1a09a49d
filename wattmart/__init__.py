"""Spark jobs that relate data-center load to residential electricity prices.

``functions`` builds column expressions, ``operators`` provides schema-agnostic DataFrame
transformations, ``sources`` handles I/O, and ``plans`` and ``streaming`` compose these into jobs.
"""

__version__ = "0.3.0"
