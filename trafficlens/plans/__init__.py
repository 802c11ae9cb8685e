"""Jobs: compositions of operators that answer one question each.

Functions named after a job take DataFrames and parameters and return a DataFrame; the
``*_from`` helpers in :mod:`trafficlens.plans.pipeline` bind them to a folder of input
tables and share the expensive intermediates (clusters, hotspots, forecaster) within one
Spark application.
"""
