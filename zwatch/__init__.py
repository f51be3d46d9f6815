"""zwatch: z-score anomaly analytics on Spark DataFrames.

The package finds and summarizes outliers in large event tables. Raw text
exports are conformed to typed columns, global or per-entity baselines
(mean and sample standard deviation) are fitted in one aggregation pass,
rows are scored and flagged by named rules, and the results are ranked,
rolled up, written out or scored continuously on a stream.

Layout:
    functions/  column expressions (parsing, scores, time buckets, hashing)
    sources/    table readers, conforming casts, writers, synthetic tables
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      the five domains and the queries and jobs built on them
    streaming/  the same rules on Structured Streaming sources
"""

__version__ = "0.1.0"
