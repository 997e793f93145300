"""Payment-risk analytics on Apache Spark: ingest, refine, validate, train, score and monitor."""

__version__ = "0.1.0"
