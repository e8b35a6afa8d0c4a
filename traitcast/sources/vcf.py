"""VCF text as DataFrames: header, sample catalogue, variant rows, quarantine and calls.

Input is the raw-text shape ``(file_name, line_no, line)`` (the ``vcf_lines``
table, or ``sources.text.read_text_lines`` over ``.vcf`` files). Per file:
leading ``##`` lines are meta; the first line by ``line_no`` that does not
start with ``##`` is the header; it is split on tabs and fields 10 onward are
the sample ids. Every later line is a variant row, valid only when its tab
field count equals the header's; other rows are quarantined, never silently
dropped. ``variant_ord`` is the 1-based rank of a valid row among its file's
valid rows by line number: file order, not chromosome order, fixes a variant's
position in the feature map.

Joins of lines to headers are left to adaptive execution: a small header
table is broadcast at run time, a large one is joined by shuffle with skewed
files split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.functions.genotype import genotype_code
from traitcast.operators.ordinal import ordinal

# Number of fixed fields before the first sample: CHROM POS ID REF ALT QUAL FILTER INFO FORMAT.
FIXED_FIELDS = 9
# Lines per ordinal block when numbering variant rows.
LINE_BLOCK_BITS = 12


def vcf_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header: ``file_name, header_no, expected, samples``.

    The header's line number comes from a narrow hash aggregate; only then is the
    header text itself fetched by a join, so wide variant lines are never sorted."""
    header_no = (lines.filter(~F.col("line").startswith("##"))
                 .groupBy("file_name").agg(F.min("line_no").alias("header_no")))
    first = lines.join(header_no, (lines["file_name"] == header_no["file_name"])
                       & (lines["line_no"] == header_no["header_no"]), "left_semi")
    fields = F.split(F.col("line"), "\t")
    return first.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.size(fields).alias("expected"),
        F.slice(fields, FIXED_FIELDS + 1, 1 << 30).alias("samples"),
    )


def search_headers(lines: DataFrame, reach: int = 1024) -> DataFrame:
    """``vcf_headers`` from the first lines of the files, as far down as needed.

    The limit on ``line_no`` reaches the Parquet scan, so that row groups further down aren't read. Only when a
    file has no header among its first ``reach`` lines are more lines looked at."""
    files, last = lines.agg(F.count_distinct("file_name"), F.max("line_no")).first()
    while True:
        near = lines.filter(F.col("line_no") <= reach)
        if reach >= (last or 0) or near.filter(~F.col("line").startswith("##")).select("file_name").distinct().count() == files:
            return vcf_headers(near)
        reach *= 64


def vcf_samples(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Sample catalogue: ``file_name, sample_idx`` (1-based), ``sample_id`` as written."""
    h = headers if headers is not None else vcf_headers(lines)
    return h.select("file_name", F.posexplode_outer("samples").alias("pos", "sample_id")).filter(
        F.col("pos").isNotNull()).select("file_name", (F.col("pos") + 1).cast("int").alias("sample_idx"), "sample_id")


def _below_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    body = lines.join(headers.select("file_name", "header_no", "expected"), "file_name")
    return body.filter(F.col("line_no") > F.col("header_no"))


def after_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The valid variant rows as text: lines after their file's header with as many fields."""
    return _below_header(lines, headers).filter(field_count(F.col("line")) == F.col("expected"))


def field_count(line: F.Column) -> F.Column:
    """Number of tab-separated fields, counted without splitting the line."""
    return F.length(line) - F.length(F.translate(line, "\t", "")) + 1


def vcf_body(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Lines after each file's header with their fields: ``file_name, line_no,
    fields, n_fields, expected, valid``."""
    h = headers if headers is not None else vcf_headers(lines)
    body = _below_header(lines, h)
    fields = F.split(F.col("line"), "\t")
    return body.select(
        "file_name", "line_no", fields.alias("fields"), F.size(fields).alias("n_fields"), "expected",
        (F.size(fields) == F.col("expected")).alias("valid"))


def vcf_fixed(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Narrow view of the lines after each header: ``file_name, line_no, n_fields, expected, valid,
    fixed`` where ``fixed`` holds the nine fixed fields (the sample calls are not split)."""
    h = headers if headers is not None else vcf_headers(lines)
    body = _below_header(lines, h)
    n = field_count(F.col("line"))
    return body.select("file_name", "line_no", n.alias("n_fields"), "expected", (n == F.col("expected")).alias("valid"),
                       F.slice(F.split(F.col("line"), "\t", FIXED_FIELDS + 1), 1, FIXED_FIELDS).alias("fixed"))


def variant_ordinals(lines: DataFrame, headers: DataFrame | None = None, fixed: DataFrame | None = None
                     ) -> DataFrame:
    """``file_name, line_no, variant_ord`` of each valid row, ranked on the narrow line keys.

    ``fixed`` may pass a (persisted) ``vcf_fixed`` result to reuse."""
    f = fixed if fixed is not None else vcf_fixed(lines, headers)
    v = f.filter("valid").select("file_name", "line_no")
    v = ordinal(v, ["file_name"], ["line_no"], block=F.shiftright(F.col("line_no"), LINE_BLOCK_BITS),
                name="variant_ord")
    return v.withColumn("variant_ord", F.col("variant_ord").cast("int"))


def vcf_quarantine(lines: DataFrame, headers: DataFrame | None = None, fixed: DataFrame | None = None
                   ) -> DataFrame:
    """Variant rows whose field count differs from the header's."""
    b = fixed if fixed is not None else vcf_fixed(lines, headers)
    return b.filter(~F.col("valid")).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), F.col("n_fields").cast("int").alias("n_fields"),
        F.col("expected").cast("int").alias("expected"), F.get(F.col("fixed"), 0).alias("chrom"))


def vcf_valid_rows(lines: DataFrame, headers: DataFrame | None = None, fixed: DataFrame | None = None) -> DataFrame:
    """Valid variant rows with ``variant_ord``: ``file_name, line_no, variant_ord, fields, expected``.

    Rows are numbered on the narrow line keys and the numbers joined back, so the
    wide rows move at most once (not at all when the key table is broadcast)."""
    h = headers if headers is not None else vcf_headers(lines)
    b = vcf_body(lines, h).filter("valid").drop("valid", "n_fields")
    return b.join(variant_ordinals(lines, h, fixed), ["file_name", "line_no"])


def variant_key(fields: str = "fields") -> F.Column:
    """``CHROM_POS`` as written in the row."""
    return F.concat_ws("_", F.get(F.col(fields), 0), F.get(F.col(fields), 1))


def vcf_variants(lines: DataFrame, headers: DataFrame | None = None, fixed: DataFrame | None = None
                 ) -> DataFrame:
    """Variant catalogue: the valid rows in file order with their key and fixed fields."""
    h = headers if headers is not None else vcf_headers(lines)
    fx = fixed if fixed is not None else vcf_fixed(lines, h)
    v = fx.filter("valid").join(variant_ordinals(lines, h, fx), ["file_name", "line_no"])
    v = v.withColumnRenamed("fixed", "fields")
    f = F.col("fields")
    return v.select(
        "file_name", "variant_ord", F.col("line_no").cast("int").alias("line_no"),
        F.get(f, 0).alias("chrom"), F.get(f, 1).try_cast("bigint").alias("pos"), variant_key().alias("variant_id"),
        F.get(f, 3).alias("ref"), F.get(f, 4).alias("alt"), F.get(f, 6).alias("filter"), F.get(f, 8).alias("format"))


def vcf_calls(lines: DataFrame, headers: DataFrame | None = None, fixed: DataFrame | None = None,
              numbered: bool = True) -> DataFrame:
    """One coded call per valid row and header sample:
    ``file_name, sample_idx, sample_id, variant_ord, variant_id, gt, code``.

    Without ``numbered``, ``variant_ord`` is null and the rows are not ranked, which saves a pass over the text."""
    h = headers if headers is not None else vcf_headers(lines)
    valid = vcf_valid_rows(lines, h, fixed) if numbered else vcf_body(lines, h).filter("valid").withColumn(
        "variant_ord", F.lit(None).cast("int"))
    v = valid.join(h.select("file_name", "samples"), "file_name")
    calls = v.select(
        "file_name", "variant_ord", variant_key().alias("variant_id"),
        F.posexplode_outer(F.arrays_zip(F.col("samples").alias("sample_id"),
                                        F.slice("fields", FIXED_FIELDS + 1, 1 << 30).alias("gt"))).alias("pos", "c"))
    return calls.filter(F.col("pos").isNotNull()).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("sample_idx"), F.col("c.sample_id").alias("sample_id"),
        "variant_ord", "variant_id", F.col("c.gt").alias("gt"), genotype_code(F.col("c.gt")).alias("code"))


def read_vcf(spark, path) -> DataFrame:
    """Read VCF files from disk as line-numbered text (``line_id, file_name, line_no, line``), the
    input every function of this module takes. Large files are split across tasks; line order
    is recovered from the scan."""
    from traitcast.sources.text import read_text_lines
    return read_text_lines(spark, path)
