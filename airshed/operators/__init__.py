"""DataFrame-to-DataFrame transformations.

To handle data skew, no operator processes a whole city, file or table in a single task. Windows
run over range buckets, blocks of a series, or aggregates whose size is bounded by the number of
calendar periods.
"""
