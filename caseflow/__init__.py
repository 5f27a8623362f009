"""caseflow: relate a stream of social-media posts to daily case counts, on Spark.

The library keeps running word frequencies per UTC day, counts posts per
minute by country and worldwide, and joins those counts with daily case
snapshots and a country lookup to report cases, new cases, population and
new cases per post.

Layout:

* ``functions`` - column expressions (tokenizer, lenient numbers, day labels,
  payload classification).
* ``sources`` - table readers and writers (raw topics, snapshots, lookup,
  partitioned warehouse tables).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans`` - batch queries and jobs over a data directory.
* ``streaming`` - Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
