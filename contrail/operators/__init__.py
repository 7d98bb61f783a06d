"""Analytic operators: pure functions of DataFrames that never collect to the driver."""
