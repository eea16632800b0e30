"""Relational operators: keep-first dedups, joins, KPIs and analytics over DataFrames."""
