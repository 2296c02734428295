"""DataFrame -> DataFrame operators of the forecaster.

Each operator is lazy: it declares a plan and leaves execution to Spark.
"""
