"""martlayer: a layered e-commerce order warehouse built on Spark DataFrames.

Layers follow the usual warehouse split:

* ``sources``   – landing-text parsing, typed ingest, extracts and table writers (ODS)
* ``plans``     – the warehouse jobs: clean fact (DWD), user snapshots, preferences,
                  value segments and the wide table (DWS), reports (ADS), exploration
                  and reconciliation, and the restartable daily run
* ``quality``   – data-quality rules, baselines and check evaluation
* ``streaming`` – Structured Streaming jobs over the order-event topic
* ``functions`` – column expressions shared by the jobs
* ``operators`` – reusable DataFrame building blocks (latest version, exact median, ...)

Every job takes DataFrames or paths and explicit dates; nothing reads the clock.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
