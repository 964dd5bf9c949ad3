"""Reusable DataFrame operators.

* ``dedup``     keep-first per key, blanking repeated values, union with precedence
* ``ranking``   global row numbers and equal-count buckets without a single-task window
* ``quality``   constraint checks that return their violations as DataFrames
* ``graph``     connected components by iterative min-label propagation
"""
