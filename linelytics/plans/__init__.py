"""Job entry points. Each job reads the plant's tables from `source_dir` and returns a DataFrame.

Jobs that accept an `output_dir` also maintain tables there (see `sources.store`). If it is omitted,
they use a new scratch directory under the session's checkpoint directory.
"""
