"""Shared derived views of one folder of tables.

``Deliveries`` builds, lazily and once per instance, the frames most jobs start from:
typed order lines of accepted files, order headers, typed customer records and the
first customer per mobile. Nothing runs until a job's result is acted on.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.timestamps import DEFAULT_SOURCE_TZ
from ordermart.operators.dedup import dedup_customers, first_arrival_headers, order_headers
from ordermart.sources.customers import clean_customer_fields, read_customers, resolve_customer_columns
from ordermart.sources.orders import read_order_lines
from ordermart.session import checkpoint_dir
from ordermart.tables import Tables


class Deliveries:
    def __init__(self, spark: SparkSession, root: str, source_tz: str = DEFAULT_SOURCE_TZ):
        self.tables = Tables(spark, root)
        self.spark = spark
        self.source_tz = source_tz

    @cached_property
    def lines(self) -> DataFrame:
        """Typed order lines of accepted files."""
        return read_order_lines(self.tables.order_lines, self.source_tz)

    @cached_property
    def headers(self) -> DataFrame:
        """One header per order id, earliest line wins."""
        return order_headers(self.lines)

    @cached_property
    def arrival_headers(self) -> DataFrame:
        """One header per order id, first-arriving line wins."""
        return first_arrival_headers(self.lines)

    @cached_property
    def resolved_customers(self) -> DataFrame:
        return resolve_customer_columns(self.tables.delivery_files, self.tables.customer_rows)

    @cached_property
    def cleaned_customers(self) -> DataFrame:
        """Every record of accepted customers files, cleaned, not deduplicated."""
        return clean_customer_fields(self.resolved_customers)

    @cached_property
    def customers(self) -> DataFrame:
        """Cleaned records, first per mobile within each file."""
        return read_customers(self.tables.delivery_files, self.tables.customer_rows)

    def materialize(self) -> "Deliveries":
        """Checkpoint the parsed lines, headers and first customers to the shared folder,
        for runs that read them several times (one parse, many KPIs and writes)."""
        checkpoint_dir(self.spark)
        self.__dict__["lines"] = self.lines.checkpoint()
        self.__dict__["headers"] = self.headers.checkpoint()
        self.__dict__["first_customers"] = self.first_customers.checkpoint()
        return self

    @cached_property
    def first_customers(self) -> DataFrame:
        """First customer per mobile across all files."""
        return dedup_customers(self.customers)
