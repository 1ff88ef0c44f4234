"""DataFrame transforms: loading, daily merges, erasure, audit, analytics, quality reports,
graphs, sketches and free-text scans. Each takes and returns DataFrames; none collects data
rows to the driver."""
