"""Trait sheets and the trait selection.

A trait sheet is a CSV keyed by accession id (``acid``) with one text column
per trait. ``phenotype_values`` turns the wide sheet into one parsed value per
row and configured trait, with a status of ``ok``, ``missing`` or
``invalid``. Quantity traits (kind ``n``) parse decimal text; quality traits
(kind ``p``) keep the level text exactly as stored, so levels that differ only
in case or blanks stay distinct levels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitcast.operators.ordinal import ordinal

# Cell texts (after trimming white space) that mean "no value".
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-nan", "null", "NULL", "None", "#N/A")
# A decimal number: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
QUANTITY, QUALITY = "n", "p"


@dataclass(frozen=True)
class Trait:
    name: str
    kind: str
    train_fraction: float = 0.7
    epochs: int = 5


def load_traits(config: DataFrame) -> list[Trait]:
    """The trait selection as a list (a small, fixed configuration table)."""
    rows = config.select("trait", "kind", "train_fraction", "epochs").collect()
    return [Trait(r["trait"], r["kind"], float(r["train_fraction"]), int(r["epochs"])) for r in rows]


def traits_frame(spark: SparkSession, traits: list[Trait]) -> DataFrame:
    """The trait selection as a small DataFrame (for broadcast joins)."""
    return spark.createDataFrame([(t.name, t.kind, t.train_fraction, t.epochs) for t in traits],
                                 "trait string, kind string, train_fraction double, epochs int")


def trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def phenotype_values(rows: DataFrame, traits: list[Trait]) -> DataFrame:
    """One row per sheet row and configured trait:
    ``row_id, acid, trait, kind, raw, value, level, status``.

    A trait with no column in the sheet reads as missing everywhere."""
    cols = set(rows.columns)
    cells = [F.struct(F.lit(t.name).alias("trait"), F.lit(t.kind).alias("kind"),
                      (F.col(t.name) if t.name in cols else F.lit(None)).cast("string").alias("raw"))
             for t in traits]
    long = rows.select("row_id", "acid", F.explode(F.array(*cells)).alias("c")).select(
        "row_id", "acid", "c.trait", "c.kind", "c.raw")
    t = trim_ws(F.col("raw"))
    missing = F.col("raw").isNull() | t.isin(*MISSING_TOKENS)
    numeric = t.rlike(DECIMAL_PATTERN)
    is_n = F.col("kind") == QUANTITY
    status = (F.when(missing, "missing")
              .when(is_n & ~numeric, "invalid")
              .otherwise("ok"))
    return long.select(
        "row_id", "acid", "trait", "kind", "raw",
        F.when(is_n & ~missing & numeric, t.cast("double")).alias("value"),
        F.when(~is_n & ~missing, F.col("raw")).alias("level"),
        status.alias("status"))


def invalid_values(values: DataFrame) -> DataFrame:
    """Rows whose numeric text could not be parsed, with their row and trait."""
    return values.filter(F.col("status") == "invalid").select("row_id", "acid", "trait", "raw")


def read_trait_sheets(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Read trait-sheet CSV files as ``row_id, file_name, line_no, acid, <trait columns>``, all text.

    ``line_no`` counts the header as line 1; ``row_id`` increases in file order.
    Legacy encodings such as GBK need ``spark.sql.legacy.javaCharsets`` on."""
    if encoding.upper() not in ("UTF-8", "UTF8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = (spark.read.option("header", True).option("encoding", encoding).option("inferSchema", False)
           .option("escape", '"')
           .csv(path))
    data_cols = [c for c in raw.columns]
    raw = raw.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"), *data_cols)
    numbered = ordinal(raw, ["file_name"], ["_split", "_seq"], block=F.col("_split"), name="_ord")
    return numbered.select(
        F.col("_seq").alias("row_id"), "file_name", (F.col("_ord") + 1).cast("int").alias("line_no"),
        *data_cols)
