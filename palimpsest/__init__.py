"""palimpsest: wiki edit-history and link-graph analytics on Apache Spark.

The package turns raw page-history XML dumps and page-link SQL dumps into
typed master tables, and answers questions over them with DataFrame jobs:
who contributed most to a topic, how pages link to each other, how editing
evolves over time, and what a live change feed says right now.

Layout:

* ``sources``   -- readers and writers: raw dump scans, the master lake.
* ``functions`` -- column expressions shared by every job (titles,
  contributors, timestamps).
* ``operators`` -- reusable DataFrame building blocks (page dedup, revision
  flattening, link resolution, graph iterations, top-k).
* ``plans``     -- the jobs themselves; each public job takes
  ``(spark, base_dir, ...)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the change feed and the
  link dump.
"""

__version__ = "0.1.0"
