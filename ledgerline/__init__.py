"""ledgerline: streaming order ingest and sales analytics on Apache Spark.

The package lands four JSON topics (orders, order_items, customers, products)
into append-only tables with Structured Streaming and answers sales questions
over those tables with DataFrame plans that Catalyst optimises.

Layout:

* ``functions``  column expressions: lenient JSON coercion, order-time parsing,
  line amounts.
* ``sources``    topic readers (Kafka or an archive of Kafka records), the
  landed tables and JSON publishing.
* ``operators``  reusable DataFrame building blocks: decoding, joins with
  pre-aggregation, data-quality checks, sketches, sessions.
* ``plans``      the reports and analytics built from the operators.
* ``streaming``  checkpointed ingest jobs and continuously maintained results.
"""

__version__ = "0.1.0"
