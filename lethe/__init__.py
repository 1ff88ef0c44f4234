"""lethe: keep personal data in analytics tables current, and forget people on request.

The package loads landing feeds into fact and dimension tables, merges daily feeds into them,
erases users (singly, in batches or as a stream), audits every erasure step, purges superseded
table files and verifies that no erased identifier is left. Everything runs as Spark DataFrame
jobs over Parquet, so the same code serves a laptop and a large cluster.

Layout:
    lethe.specs        table and erasure-rule specifications
    lethe.functions    column expressions (time parsing, tombstones, text normal forms)
    lethe.sources      feed readers (Parquet, CSV) and the versioned Parquet table store
    lethe.operators    DataFrame transforms: loading, merging, erasure, audit, analytics
    lethe.plans        end-to-end jobs that take (spark, feed_dir) and return a DataFrame
    lethe.streaming    Structured Streaming versions of the daily ingest and erasure jobs
"""

__all__ = ["specs"]
