"""Raw training logs to a per-file, per-trait, per-epoch history.

Per file, lines in ``line_no`` order: the first 16 (run header) and the last 2
(save notice and end marker) are dropped. A remaining line counts for trait T
when it contains `` | `` and T is a whole space-separated token of the text
before the first `` | ``. The text after it is split on ``,`` and each piece on
``:``; the value is the piece's second part, by position, key names ignored.
Quantity traits need 3 values (train_loss, test_loss, r), quality traits 6
(train_loss, test_loss, acc, recall, f1, precision). Lines with another count
or a value that is neither a number nor ``nan`` are skipped. The epoch is the
rank of the kept line among the file's kept lines for T (the printed epoch
number is ignored); ``nan`` reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.operators.ordinal import ordinal
from traitcast.sources.phenotypes import QUALITY, QUANTITY

HEAD_LINES = 16
TAIL_LINES = 2
SEPARATOR = " | "
# Value positions after the separator, per trait kind.
QUANTITY_FIELDS = ["train_loss", "test_loss", "r"]
QUALITY_FIELDS = ["train_loss", "test_loss", "acc", "recall", "f1", "precision"]
HISTORY_FIELDS = ["train_loss", "test_loss", "r", "acc", "recall", "f1", "precision"]
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
LINE_BLOCK_BITS = 12


def log_body(lines: DataFrame) -> DataFrame:
    """Lines of each file without its head and tail: ``file_name, line_no, line``."""
    n = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordinal(lines.select("file_name", "line_no", "line"), ["file_name"], ["line_no"],
                     block=F.shiftright(F.col("line_no"), LINE_BLOCK_BITS), name="_k")
    body = ranked.join(n, "file_name")
    return body.filter((F.col("_k") > HEAD_LINES) & (F.col("_k") <= F.col("_n") - TAIL_LINES)).select(
        "file_name", "line_no", "line")


def log_history(lines: DataFrame, kinds: DataFrame) -> DataFrame:
    """``file_name, trait, epoch, train_loss, test_loss, r, acc, recall, f1, precision``.

    ``kinds``: ``trait, kind`` for the traits to read (a small, fixed table)."""
    body = log_body(lines).filter(F.instr("line", SEPARATOR) > 0)
    prefix = F.substring_index("line", SEPARATOR, 1)
    rest = F.expr(f"substr(line, instr(line, '{SEPARATOR}') + {len(SEPARATOR)})")
    tok = body.select("file_name", "line_no", rest.alias("rest"),
                      F.explode(F.array_distinct(F.split(prefix, " "))).alias("trait"))
    m = tok.join(F.broadcast(kinds.select("trait", "kind")), "trait")  # one row per configured trait
    vals = F.transform(F.split("rest", ","), lambda p: F.trim(F.try_element_at(F.split(p, ":"), F.lit(2))))
    m = m.select("file_name", "line_no", "trait", "kind", vals.alias("v"))
    want = F.when(F.col("kind") == QUANTITY, len(QUANTITY_FIELDS)).otherwise(len(QUALITY_FIELDS))
    good = F.forall("v", lambda x: x.isNotNull() & (x.rlike(NUMBER_PATTERN) | (F.lower(x) == "nan")))
    kept = m.filter((F.size("v") == want) & good)
    kept = ordinal(kept, ["file_name", "trait"], ["line_no"],
                   block=F.shiftright(F.col("line_no"), LINE_BLOCK_BITS), name="epoch")

    def num(i):
        x = F.get(F.col("v"), i)
        return F.when(F.lower(x) == "nan", F.lit(None)).otherwise(x.cast("double"))

    is_n = F.col("kind") == QUANTITY
    cols = {
        "train_loss": num(0), "test_loss": num(1),
        "r": F.when(is_n, num(2)),
        "acc": F.when(~is_n, num(2)), "recall": F.when(~is_n, num(3)),
        "f1": F.when(~is_n, num(4)), "precision": F.when(~is_n, num(5)),
    }
    return kept.select("file_name", "trait", F.col("epoch").cast("int").alias("epoch"),
                       *[cols[c].alias(c) for c in HISTORY_FIELDS])


def series_for(kind: str) -> list[str]:
    return QUANTITY_FIELDS if kind == QUANTITY else QUALITY_FIELDS if kind == QUALITY else []
