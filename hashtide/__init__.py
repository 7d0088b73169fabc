"""hashtide: trending words, hashtags and distinct-count sketches over streams of short posts.

The library is a set of ``DataFrame -> DataFrame`` steps built from Spark's own functions.
The same steps run over stored tables (batch) and over Structured Streaming sources, so a
report computed on a replayed table equals the one a live, checkpointed stream produces.

Packages:

* ``hashtide.functions`` -- column expressions: line and token splitting, the hashtag rule,
  the Flajolet-Martin hash and rank, UTF-8 and ASCII checks, time buckets.
* ``hashtide.operators`` -- the steps: tokenizing, windowed counts, top-k, sketches,
  running totals, subscription filters, feed validation, message shaping.
* ``hashtide.sources`` -- table readers with declared schemas and the stream sources
  (files, socket, Kafka) and sinks.
* ``hashtide.plans`` -- the named reports, each a function of ``(spark, table_dir)``;
  ``hashtide.plans.continuous`` runs the stream-defined ones as checkpointed stream replays
  and ``hashtide.plans.catalog`` maps every report name to its function.
* ``hashtide.streaming`` -- checkpointed streaming jobs and the report sink.
"""

__version__ = "0.1.0"
