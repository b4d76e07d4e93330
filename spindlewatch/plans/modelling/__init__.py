"""Statistical models of drive lifetime and health.

Spark computes the aggregates each model needs; only a few model parameters leave the cluster.
"""
