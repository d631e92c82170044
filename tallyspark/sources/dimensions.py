"""Dimension tables kept as keyed JSON files, the form in which users edit them.

Each file is one JSON object: merchants of the lookup, ``Parent > Leaf`` paths of the taxonomy, issuer labels
or budget categories lead to what is known about them. Budgets have a file for each account and year, in
folders named ``account_id=<id>/year=<year>``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP = "canonical_name STRING, category STRING, subcategory STRING, confidence DOUBLE, hit_count INT, primary_count INT"
TAXONOMY = "category_id INT, category_name STRING, subcategory_id INT, subcategory_name STRING"
#: Per dimension: what a key leads to, and where its parts go.
ENTRIES = {
    "lookup": (f"STRUCT<{LOOKUP}>", {c.split()[0]: c.split()[0] for c in LOOKUP.split(", ")}),
    "taxonomy": (f"STRUCT<{TAXONOMY}>", {"category": "category_name", "subcategory": "subcategory_name", "category_id": "category_id", "subcategory_id": "subcategory_id"}),
    "issuer": ("STRING", {"category_path": ""}),
    "budget": ("DECIMAL(18,2)", {"amount": ""}),
}
COLUMNS = {
    "dimension": "string", "account_id": "bigint", "year": "int", "key": "string", "canonical_name": "string", "category": "string",
    "subcategory": "string", "category_id": "int", "subcategory_id": "int", "category_path": "string", "confidence": "double",
    "hit_count": "int", "primary_count": "int", "amount": "decimal(18,2)",
}


def json_files(spark: SparkSession, path: str, entry: str) -> DataFrame:
    """Each file below ``path`` with its ``content`` as a map from keys to ``entry``, null if it is not one whole
    JSON object; no rows where nothing is."""
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"file STRING, account_id BIGINT, year INT, content MAP<STRING, {entry}>")
    # As a list's only element, an object followed by other text is no valid JSON.
    read = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"ARRAY<MAP<STRING, {entry}>>")
    place = [F.col(c).cast(t).alias(c) if c in files.columns else F.lit(None).cast(t).alias(c) for c, t in (("account_id", "bigint"), ("year", "int"))]
    return files.select(F.col("_metadata.file_path").alias("file"), *place, F.when(F.size(read) == 1, read[0]).alias("content"))


def load_dimension(spark: SparkSession, path: str, dimension: str) -> tuple[DataFrame, DataFrame]:
    """(one row per file and key, the files that cannot be read) of a ``lookup``, ``taxonomy``, ``issuer`` or
    ``budget`` kept at ``path``. A missing or broken file gives no rows; what an entry lacks is null."""
    entry, parts = ENTRIES[dimension]
    files = json_files(spark, path, entry)
    rows = files.select("account_id", "year", F.explode("content").alias("key", "entry"))
    found = {"dimension": F.lit(dimension), "account_id": F.col("account_id"), "year": F.col("year"), "key": F.col("key")}
    found |= {column: F.col("entry")[part] if part else F.col("entry") for column, part in parts.items()}
    broken = files.where("content IS NULL").select(F.lit(dimension).alias("dimension"), "file")
    return rows.select(*[found.get(c, F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()]), broken
