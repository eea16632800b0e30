"""Structured Streaming loads and continuously updated KPIs over arriving delivery files."""
