"""keyfold: keyed map/reduce analytics on Spark DataFrames.

Subpackages:
    sources    declared table schemas, strict readers, integer ranges
    functions  Column expressions for text and numbers
    operators  table operators: pairs, reducers, folds, frequencies, order, approximations, Python callbacks
    plans      the jobs over the tables, with DuckDB statements of their answers
    sinks      result writing and the batch-merging keyed store
    streaming  Structured Streaming jobs and their per-batch result tables
"""
