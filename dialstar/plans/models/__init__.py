"""Models of subscriber behaviour: churn, payment, segments, traffic, fraud and lifetime value.

Fitted models and evaluation reports are written to the store at ``output_dir``, or by default to
a new store in the cluster's shared directory.
"""
