"""The jobs: star profiles, serving tables, loaders and reports.

Every job comes in two layers: DataFrame builders that take input frames and
return frames, and a runner taking ``(spark, input_dir, ...)`` that reads the
input tables, writes outputs where the job has any, and returns a DataFrame.
"""
