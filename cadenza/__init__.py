"""cadenza: Spark-native loaders and analytics for a music-streaming service.

The package turns a listening log, a song catalogue, catalogue deliveries and a
daily CSV export into star schemas (three loading profiles), query-shaped
serving tables and analytics reports, all as DataFrame/SQL plans.

Subpackages and modules:
    sources    -- typed readers: Parquet inputs, JSON/CSV text lines, raw delivery files
    functions  -- column expressions (UTC calendar parts, text rules, exact sums)
    operators  -- reusable DataFrame -> DataFrame building blocks (merges, ids,
                  per-key sequences, graphs, quality checks, top-k)
    plans      -- the jobs: star profiles, serving tables, loaders, reports
    streaming  -- Structured Streaming jobs over the log read file by file
    sinks      -- written tables: counts, catalog registration, JDBC writes
    session    -- session defaults and the shared work folder
    cli        -- ``python -m cadenza <job> --input ... --output ...``
"""

__version__ = "0.1.0"
