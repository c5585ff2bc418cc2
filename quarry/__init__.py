"""quarry: DataFrame jobs for listening logs, retail sales, search logs, keyed
tables, wide-column cells, matrices, graphs and streams, built on Spark's
public API.

Layout:
  sources/    readers and writers (declared schemas, text trees, catalog tables)
  functions/  Column expressions shared by the jobs (tokens, parsing, ranking)
  operators/  DataFrame -> DataFrame transforms, one module per domain
  plans/      complete jobs of (spark, data_dir) that read tables, run the
              operators, write their outputs and return the result
  streaming/  Structured Streaming jobs sharing the batch operators
"""

__version__ = "0.1.0"
