"""tunegraph: clustering and artist-graph analytics over song catalogues on Spark.

The package is a set of functions over Spark DataFrames:

* ``sources``   -- reading the song, artist-term and similar-artist tables (Parquet or
  ``;``-delimited text), parsing delivered text lines, and writing results.
* ``functions`` -- column expressions shared by every job (number validation, keys).
* ``operators`` -- the distributed algorithms: seeded k-means, bottom-up midpoint
  clustering, artist popularity, the shared-term graph and clustering on it.
* ``plans``     -- the named analyses, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the landing table of deliveries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
