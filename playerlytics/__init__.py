"""playerlytics: game-player churn and retention analytics on Spark.

The package is a set of DataFrame-in / DataFrame-out operators (``operators``),
column expressions and small numeric helpers (``functions``), table readers and
writers (``sources``), Structured Streaming jobs (``streaming``) and end-to-end
jobs that read a folder of tables and compose the operators (``plans``).
"""

__version__ = "0.1.0"
