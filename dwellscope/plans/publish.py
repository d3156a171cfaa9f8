"""Copying stored cases and their results to an outside database or file store, and reading them back.

The caller names the target by a Spark format and its options.  For a database that is ``jdbc`` with a ``url``
and so on; for files, any format that keeps types, such as ``parquet`` or ``orc``, with the ``path`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .storage import CASES, RESULTS, Store, StoreError

#: Formats that store text only, where NULL and empty text or times could be mixed up.
TYPELESS = ("csv", "text", "json", "xml")


def _target(options: dict[str, str], table: str) -> dict[str, str]:
    """The options for one table of the target: a folder of its own, or the table's name in the database."""
    if "path" in options:
        return options | {"path": f"{options['path'].rstrip('/')}/{table}"}
    # Times without a zone stay so when they are read back.
    return options | {"dbtable": table, "preferTimestampNTZ": "true"}


def published(spark: SparkSession, fmt: str, options: dict[str, str], table: str, schema: T.StructType) -> DataFrame:
    """A table read back from the target, with the names and types it was written with."""
    rows = spark.read.format(fmt).options(**_target(options, table)).load()
    names = {c.lower(): c for c in rows.columns}
    return rows.select(*[rows[f"`{names[f.name.lower()]}`"].cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_results(store: Store, fmt: str, options: dict[str, str], results_table: str = RESULTS,
                    cases_table: str = CASES) -> DataFrame:
    """Writes all results and then all cases to the target; returns the results read back from there.

    Both tables of the target are replaced, so publishing again doubles nothing.  Results go first: a case in
    the target always has all its results.  A failed write raises, and nothing after it is written.
    """
    if fmt.lower() in TYPELESS:
        raise ValueError(f"{fmt} does not keep types or tell NULL from empty text")
    results = store.table(RESULTS)
    for table, rows in ((results_table, results), (cases_table, store.table(CASES))):
        try:
            rows.write.format(fmt).options(**_target(options, table)).mode("overwrite").save()
        except Exception as exc:
            raise StoreError(f"publishing {table} failed: {exc}") from exc
    return published(store.spark, fmt, options, results_table, results.schema)
