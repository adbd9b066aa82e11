"""squall: payment stream routing and storm-observation modelling on Apache Spark.

Two job families share this package:

* payments: JSON payment messages (from a Kafka topic or a landing folder of
  JSON-lines files) are parsed against a fixed all-string schema, validated,
  routed to a ledger by sort-code parity, reported on, and delivered to
  checkpointed, replay-safe sinks.
* storms: six-hourly storm observation files are cleaned, turned into feature
  vectors, used to train and evaluate random forest, linear and logistic
  models, and scored in batch or as a stream.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so it runs unchanged on batch and streaming input and is planned
by Catalyst. Jobs in :mod:`squall.plans` take a ``SparkSession`` and a folder
holding the input tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
