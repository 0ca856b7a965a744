"""Deterministic synthetic source tables of any size, for load tests without real customer data.

The same input and seed produce the same rows on any cluster. Each job writes its table to the
store at ``output_dir``, or to a new store in the cluster's shared directory.
"""
