"""Readers of the two delivery feeds: order lines and customer records."""
