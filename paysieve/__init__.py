"""Card payment fraud detection on Apache Spark: ingestion, features, training, evaluation, scoring and explanations."""

__version__ = "0.1.0"
