"""ledgerlake: a Spark-native warehouse and KPI library for retail-bank transactions.

Customers own accounts and accounts carry transactions. The library lands CSV files,
stages them as text, conforms and validates them into typed dimension and fact tables,
and computes the bank's reporting, dashboard, fraud and data-quality figures as lazy
DataFrame functions that scale from a laptop to a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
