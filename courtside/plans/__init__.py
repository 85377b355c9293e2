"""Query plans: staging views, marts, dashboards, analytics and quality checks.

Each function maps DataFrames to a DataFrame and leaves planning to Catalyst.
"""
