"""Customer and order analytics on Spark.

Reads delivered customer and order-line files, validates and cleans them, loads them
into stored tables so that a repeated delivery changes nothing, and computes order
KPIs (repeat customers, monthly trends, regional revenue, top spenders) over both the
delivered files (DataFrame API) and the stored tables (Spark SQL).
"""

__all__ = ["session", "tables"]
