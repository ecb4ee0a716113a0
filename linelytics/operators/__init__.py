"""Generic DataFrame operators that Spark lacks, independent of domain concepts such as machines or batches."""
