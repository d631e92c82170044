"""Loading the input tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are lazy, so the
projections and filters that operators apply later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.state import current

TABLE_NAMES = (
    "account_users",
    "statement_lines",
    "feed_expenses",
    "ledger_rows",
    "merchant_lookup",
    "category_tree",
    "issuer_categories",
    "category_rules",
    "budgets",
    "review_feedback",
    "export_marks",
    "published_months",
    "statement_files",
    "bank_profiles",
    "feed_pages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).ledger_rows``.

    With a ``state_dir``, tables come as earlier runs with that folder left them.
    """

    def __init__(self, spark: SparkSession, root: str, state_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.state_dir = state_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            delivered = self.spark.read.parquet(table_path(self.root, name))
            self._cache[name] = current(delivered, name, self.state_dir) if self.state_dir else delivered
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.get(name)
        raise AttributeError(name)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the session's shuffle partition count.

    Used in front of a dedupe or aggregation on the same keys, so that exchange is the only
    shuffle; because the count is explicit, adaptive execution cannot fold the CPU-heavy text
    parsing that follows into a single task when the input is small. On a cluster the count is
    ``spark.sql.shuffle.partitions``, sized there for the data.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
