"""Loading the serving warehouse: staged by Spark, then taken over in one transaction.

Spark writes every table, or what changed in it, to a staging table of the
same database, in parallel and without touching what reports read. One
transaction then moves the rows over, so readers see the old state or the new
one and a load that stops half-way leaves nothing behind but its staging
tables. Sales rows refer to dimension rows; they are removed before and added
after them. The database numbers new sales rows itself.

The connection is opened by Spark's driver, on whose class path the database's
JDBC driver must lie. The statements are PostgreSQL's.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.changes import DELETE, INSERT, UPDATE

FACT, FACT_KEY = "fact_sales", "order_id"
# Dimension tables in loading order, with their keys.
DIMENSIONS = {"dim_date": "date_key", "dim_customer": "customer_key", "dim_product": "product_key"}
# Days are only ever added, so that holidays entered by hand stay.
CALENDAR = "dim_date"


@dataclass(frozen=True)
class Step:
    """One statement of a load; ``counts`` names the figure that its number of rows belongs to."""

    sql: str
    counts: str | None = None


@dataclass(frozen=True)
class Staged:
    """A table of the warehouse and the staging table with its rows."""

    table: str
    staging: str
    columns: tuple[str, ...]

    def insert(self, where: str = "", conflict: str = "") -> str:
        names = ", ".join(self.columns)
        return f"INSERT INTO {self.table} ({names}) SELECT {names} FROM {self.staging}{where}{conflict}"


def full_load(staged: Mapping[str, Staged]) -> list[Step]:
    """Replace all sales, customers and products, and add missing days."""
    steps = [Step(f"DELETE FROM {staged[name].table}") for name in [FACT, *DIMENSIONS] if name != CALENDAR]
    for name, key in DIMENSIONS.items():
        conflict = f" ON CONFLICT ({key}) DO NOTHING" if name == CALENDAR else ""
        steps.append(Step(staged[name].insert(conflict=conflict), name))
    return [*steps, Step(staged[FACT].insert(), FACT)]


def change_load(staged: Mapping[str, Staged]) -> list[Step]:
    """Apply change sets (with a column ``change``) to the tables named in ``staged``."""
    fact = staged[FACT]
    gone = "DELETE FROM {0} USING {1} WHERE {0}.{2} = {1}.{2} AND {1}.change {3}"
    steps = [
        Step(gone.format(fact.table, fact.staging, FACT_KEY, f"= '{DELETE}'"), f"{FACT} {DELETE}"),
        # New rows too, in case this load is the repeat of one whose end was not recorded.
        Step(gone.format(fact.table, fact.staging, FACT_KEY, f"<> '{DELETE}'")),
    ]
    dimensions = [(staged[name], name, key) for name, key in DIMENSIONS.items() if name in staged]
    for dim, name, key in dimensions:
        update = ", ".join(f"{c} = EXCLUDED.{c}" for c in dim.columns if c != key)
        action = "NOTHING" if name == CALENDAR else f"UPDATE SET {update}"
        steps.append(Step(dim.insert(f" WHERE change <> '{DELETE}'", f" ON CONFLICT ({key}) DO {action}"), name))
    steps += [Step(fact.insert(f" WHERE change = '{kind}'"), f"{FACT} {kind}") for kind in (INSERT, UPDATE)]
    for dim, name, key in dimensions:
        if name != CALENDAR:
            steps.append(Step(gone.format(dim.table, dim.staging, key, f"= '{DELETE}'")))
    return steps


def run_transaction(connection, steps: Sequence[Step]) -> dict[str, int]:
    """Run all steps or none over a ``java.sql.Connection``; returns the rows each figure counts."""
    counts: dict[str, int] = {}
    connection.setAutoCommit(False)
    try:
        statement = connection.createStatement()
        for step in steps:
            rows = statement.executeUpdate(step.sql)
            if step.counts:
                counts[step.counts] = counts.get(step.counts, 0) + rows
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    return counts


class Warehouse:
    """The serving database at a JDBC address, with its tables in ``schema``."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None, schema: str = "gold"):
        self.spark, self.url, self.properties, self.schema = spark, url, properties or {}, schema

    def connect(self):
        jvm = self.spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for name, value in self.properties.items():
            settings.setProperty(name, value)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, settings)

    def stage(self, df: DataFrame, table: str) -> None:
        df.write.mode("errorifexists").jdbc(self.url, table, properties=self.properties)

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Load the whole star schema; returns the rows added per table."""
        return self._load(tables, full_load)

    def apply(self, changes: Mapping[str, DataFrame]) -> dict[str, int]:
        """Load change sets; returns the rows per dimension, and the sales rows per kind of change."""
        return self._load(changes, change_load)

    def _load(self, tables: Mapping[str, DataFrame], plan: Callable[[Mapping[str, Staged]], list[Step]]) -> dict[str, int]:
        run, staged = uuid.uuid4().hex[:12], {}
        connection = self.connect()
        try:
            for name, df in tables.items():
                columns = tuple(c for c in df.columns if c != "change")
                staged[name] = Staged(f"{self.schema}.{name}", f"{self.schema}.{name}_load_{run}", columns)
                self.stage(df, staged[name].staging)
            return run_transaction(connection, plan(staged))
        finally:
            # Only this run's staging tables have these names.
            run_transaction(connection, [Step(f"DROP TABLE IF EXISTS {s.staging}") for s in staged.values()])
            connection.close()
