"""Training-set assembly: sheets -> values -> dictionaries -> labels -> alignment -> split.

``build_training_set`` returns one row per trait and aligned sheet row with its
label and split; feature maps are attached lazily from the packed genotypes
(``attach_features``), so the shuffle that assembles a dataset moves codes,
never the 3*H*W float maps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitcast.functions.genotype import feature_map
from traitcast.operators import alignment, dictionaries, splits
from traitcast.sources import phenotypes as ph
from traitcast.sources.phenotypes import QUALITY, QUANTITY, Trait, traits_frame
from traitcast.sources.vcf import vcf_samples


@dataclass
class Encoded:
    values: DataFrame
    levels: DataFrame
    ranges: DataFrame
    labels: DataFrame


def encode_traits(spark: SparkSession, rows: DataFrame, traits: list[Trait]) -> Encoded:
    """Parse the sheets and fit both dictionaries over all rows, then encode labels."""
    values = ph.phenotype_values(rows, traits)
    levels = dictionaries.level_dictionary(values)
    ranges = dictionaries.range_dictionary(spark, values, traits)
    labels = dictionaries.encode_labels(values, levels, ranges)
    return Encoded(values, levels, ranges, labels)


def aligned_labels(enc: Encoded, samples: DataFrame) -> DataFrame:
    """Labelled rows (non-null label) matched to samples: trait, row_id, acid, file_name, sample_idx, label, kind."""
    lab = enc.labels.filter(F.col("label").isNotNull())
    al = alignment.align(lab.select("trait", "row_id", "acid"), samples)
    return al.join(lab.select("trait", "row_id", "label", "kind"), ["trait", "row_id"])


def split_aligned(spark: SparkSession, aligned: DataFrame, traits: list[Trait], seed: int = 42) -> DataFrame:
    """Random split for quantity traits, stratified split (class = level index) for quality traits."""
    fr = traits_frame(spark, traits)
    n = aligned.filter(F.col("kind") == QUANTITY)
    p = aligned.filter(F.col("kind") == QUALITY).withColumn("class", F.col("label").try_cast("int"))
    sn = splits.random_split(n, fr, seed).withColumn("class", F.lit(None).cast("int"))
    sp = splits.stratified_split(p, fr, seed)
    return sn.unionByName(sp)


def build_training_set(spark: SparkSession, rows: DataFrame, lines: DataFrame, traits: list[Trait],
                       seed: int = 42, drop_orphans: bool = False) -> DataFrame:
    """``trait, row_id, acid, file_name, sample_idx, label, split`` for every configured trait.

    Labelled accessions without genotypes fail the job unless ``drop_orphans``."""
    enc = encode_traits(spark, rows, traits)
    samples = vcf_samples(lines)
    lab = enc.labels.filter(F.col("label").isNotNull()).select("trait", "row_id", "acid")
    alignment.check_orphans(alignment.orphans(lab, samples), drop_orphans)
    s = split_aligned(spark, aligned_labels(enc, samples), traits, seed)
    return s.select("trait", "row_id", "acid", "file_name", "sample_idx", "label", "split")


def attach_features(dataset: DataFrame, genotypes: DataFrame, height: int, width: int) -> DataFrame:
    """Add the float feature map of each row's sample (built after the join, per row)."""
    g = genotypes.select("file_name", "sample_idx", "codes")
    return dataset.join(g, ["file_name", "sample_idx"]).withColumn(
        "features", feature_map(F.col("codes"), height, width))


def label_coverage(spark: SparkSession, values: DataFrame, samples: DataFrame, traits: list[Trait]) -> DataFrame:
    """Per trait: rows by status, ok rows with and without genotypes, and samples with no ok row."""
    st = values.groupBy("trait").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("long").alias("n_ok"),
        F.sum(F.when(F.col("status") == "missing", 1).otherwise(0)).cast("long").alias("n_missing"),
        F.sum(F.when(F.col("status") == "invalid", 1).otherwise(0)).cast("long").alias("n_invalid"))
    lab = alignment.labelled_rows(values)
    al = alignment.align(lab, samples)
    na = al.groupBy("trait").agg(F.count(F.lit(1)).alias("n_aligned"),
                                 F.countDistinct("file_name", "sample_idx").alias("_covered"))
    n_samples = samples.count()
    wanted = traits_frame(spark, traits).select("trait")
    out = wanted.join(st, "trait", "left").join(na, "trait", "left").fillna(
        0, ["n_rows", "n_ok", "n_missing", "n_invalid", "n_aligned", "_covered"])
    return out.select("trait", "n_rows", "n_ok", "n_missing", "n_invalid", F.col("n_aligned").cast("long"),
                      (F.col("n_ok") - F.col("n_aligned")).cast("long").alias("n_orphan"),
                      (F.lit(n_samples) - F.col("_covered")).cast("long").alias("n_samples_unlabelled"))


def class_sizes(spark: SparkSession, enc: Encoded, samples: DataFrame, traits: list[Trait]) -> DataFrame:
    """Per quality trait and level: sheet rows, aligned rows and the stratified training quota."""
    ok = enc.values.filter((F.col("kind") == QUALITY) & (F.col("status") == "ok"))
    lv = enc.levels
    rows = ok.groupBy("trait", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    al = alignment.align(ok.select("trait", "row_id", "acid"), samples).join(
        ok.select("trait", "row_id", "level"), ["trait", "row_id"])
    na = al.groupBy("trait", "level").agg(F.count(F.lit(1)).alias("n_aligned"))
    base = lv.join(rows, ["trait", "level"], "left").join(na, ["trait", "level"], "left").fillna(
        0, ["n_rows", "n_aligned"])
    q = splits.class_quotas(base.select("trait", F.col("level_idx").alias("class"),
                                        F.col("n_aligned").alias("n_c")), traits_frame(spark, traits))
    out = base.join(q.select("trait", F.col("class").alias("level_idx"), "quota"), ["trait", "level_idx"], "left")
    return out.select("trait", "level_idx", "level", F.col("n_rows").cast("long"), F.col("n_aligned").cast("long"),
                      F.coalesce("quota", F.lit(0)).cast("long").alias("n_train"))


def repeated_accessions(values: DataFrame) -> DataFrame:
    """Accessions on two or more sheet rows and whether their parsed trait values disagree."""
    parsed = F.when(F.col("kind") == QUANTITY, F.col("value").cast("string")).otherwise(F.col("level"))
    per_row = values.groupBy("acid", "row_id").agg(
        F.sort_array(F.collect_list(F.struct("trait", parsed.alias("v")))).alias("tuple"))
    per_row = per_row.filter(F.col("acid").isNotNull()).withColumn("_sig", F.to_json("tuple"))
    g = per_row.groupBy("acid").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.countDistinct("_sig").alias("n_distinct"),
                                    F.min("row_id").alias("first_row_id"))
    g = g.filter(F.col("n_rows") >= 2)
    return g.select("acid", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"), "first_row_id")


def file_report(vcf_rows: DataFrame, vcf_ids: DataFrame, sheet_ids: DataFrame) -> DataFrame:
    """``file_name, kind, n_rows, n_rejected, n_samples, n_matched`` of every loaded file.

    ``vcf_rows`` has n_rows and n_rejected per VCF file. The others have an ``id`` per header sample or sheet row;
    ids match exactly, and a sheet's empty ones count as rows only."""
    def named(ids: DataFrame) -> DataFrame:
        return ids.filter("id <> ''").distinct()

    def matched(ids: DataFrame, others: DataFrame) -> DataFrame:
        known = others.select("id").distinct().withColumn("known", F.lit(1))
        return ids.join(known, "id", "left").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_samples"), F.count("known").alias("n_matched"))
    in_vcf, in_sheets = named(vcf_ids), named(sheet_ids)
    sheet_rows = sheet_ids.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    out = vcf_rows.withColumn("kind", F.lit("vcf")).join(matched(in_vcf, in_sheets), "file_name", "left").unionByName(
        sheet_rows.withColumn("kind", F.lit("sheet")).join(matched(in_sheets, in_vcf), "file_name", "left"), allowMissingColumns=True)
    return out.fillna(0).select("file_name", "kind", "n_rows", "n_rejected", "n_samples", "n_matched")
