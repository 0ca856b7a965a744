"""Monthly KPIs: average revenue per user (ARPU), churn, acquisition and network usage.

Jobs that report on facts read the stored star schema at ``warehouse_dir``. If none is given, they
derive the same facts from staging.
"""
