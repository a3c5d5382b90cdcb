"""nightjar: the nightly data maintenance of a social habit app with a gift shop, on Spark.

The package recomputes denormalised counters from soft-deleted child tables, resets per-day
state, loads the vendor's paged product feed and reconciles the shop catalog with it. Every
operator is a DataFrame transformation that returns a table's whole next state, so it can run
alone, inside the composed nightly job, or as a Structured Streaming job.

Layout:
    functions/  column expressions shared by the operators (live flags, day ranges, loose numbers)
    sources/    table readers, the landed-feed reader and the next-state writer
    operators/  pure DataFrame -> DataFrame operators (counters, daily resets, feed, catalog, checks)
    plans/      jobs of (spark, tables_dir): read the tables, run operators, write results
    streaming/  Structured Streaming versions of the counter and feed jobs
"""

__version__ = "0.1.0"
