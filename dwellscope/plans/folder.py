"""A folder of stored tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables


class TableFolder:
    """Readers for the tables kept under one folder, each with its explicit schema.

    The two reading tables are spread over the session's cores when their
    scan alone would give fewer tasks (see ``tables.spread``).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def pings(self) -> DataFrame:
        return tables.spread(tables.read_pings(self.spark, self.path("pings"), self.fmt))

    def ping_docs(self) -> DataFrame:
        return tables.spread(tables.read_ping_docs(self.spark, self.path("ping_docs"), self.fmt))

    def areas(self) -> DataFrame:
        return tables.read_areas(self.spark, self.path("area"), self.fmt)

    def cases(self) -> DataFrame:
        return tables.read_cases(self.spark, self.path("odcase"), self.fmt)

    def results(self) -> DataFrame:
        return tables.read_results(self.spark, self.path("wifi_main"), self.fmt)

    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.path("route_requests"), self.fmt)
