"""Runnable jobs over the project's stored tables, one function per job.

Every job takes ``(spark, base_dir)``: ``base_dir`` holds one Parquet table per
name (``vcf_lines``, ``phenotype_rows``, ``trait_config``, ``trait_models``,
``panel_variants``, ``eval_outputs``, ``training_logs``). Each returns the
job's result DataFrame; jobs whose purpose includes a stored table write it
under the shared working folder (``spark.checkpoint.dir``) and return it read
back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitcast.functions.genotype import is_missing_call, resize_codes as resize_expr
from traitcast.functions.scores import argmax
from traitcast.operators import alignment, metrics as M, splits
from traitcast.operators.checkpoints import save_marks, class_score_mean
from traitcast.operators.dictionaries import denormalize
from traitcast.operators.feature_maps import feature_maps as maps_of
from traitcast.operators.transpose import to_genotypes
from traitcast.plans import associations as A, datasets as D, evaluate as E, panels as N, predict as P, reports as R
from traitcast.plans.selection import rank_samples, wanted_traits
from traitcast.plans.structure import main_axes, place_samples
from traitcast.plans.experiments import cohort_size_study as study_sizes, cross_validate
from traitcast.plans.runs import chosen_traits, predict_from_run, run_folder, train_run, training_data
from traitcast.session import output_root, work_path, write_table
from traitcast.sources import phenotypes as ph, vcf
from traitcast.sources.logs import log_history
from traitcast.sources.tables import read_table

DEFAULT_MAP = (206, 206)
QUANTILE_ACCURACY = 10_000
TRAIT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
PREDICTION_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _lines(spark, base):
    return read_table(spark, base, "vcf_lines")


def _headers(lines: DataFrame) -> DataFrame:
    """The files' headers, stored so that later steps don't look for them in the text again."""
    return write_table(vcf.search_headers(lines), "headers")


def _fixed(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The fixed fields of all variant rows, stored: a small part of the text that several steps read."""
    return write_table(vcf.vcf_fixed(lines, headers), "fixed_fields")


def _traits(spark, base) -> list[ph.Trait]:
    return ph.load_traits(read_table(spark, base, "trait_config"))


def _kinds(spark, base) -> DataFrame:
    return read_table(spark, base, "trait_config").select("trait", "kind")


def load_files(spark: SparkSession, vcf_paths: str | list[str], sheet_paths: str | list[str], folder: str,
               encoding: str = "UTF-8") -> DataFrame:
    """Load VCF files and trait sheets into ``folder``, where the other jobs can start from them, and report on each.

    Paths name single files or folders. Variant rows of the wrong width are listed in the table ``quarantine``."""
    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        return spark.read.parquet(f"{folder}/{name}.parquet")
    lines = keep(vcf.read_vcf(spark, vcf_paths), "vcf_lines")
    sheets = keep(ph.read_trait_sheets(spark, sheet_paths, encoding), "phenotype_rows")
    headers = _headers(lines)
    fixed = _fixed(lines, headers)
    keep(vcf.vcf_quarantine(lines, headers, fixed), "quarantine")
    rows = lines.select("file_name").distinct().join(fixed.groupBy("file_name").agg(
        F.count_if("valid").alias("n_rows"), F.count_if(~F.col("valid")).alias("n_rejected")), "file_name", "left")
    return D.file_report(rows, vcf.vcf_samples(lines, headers).select("file_name", F.col("sample_id").alias("id")),
                         sheets.select("file_name", F.col("acid").alias("id")))


# --- VCF ------------------------------------------------------------------------------------------

def vcf_samples(spark: SparkSession, base: str) -> DataFrame:
    """Ordered sample ids of each VCF file's header."""
    lines = _lines(spark, base)
    return vcf.vcf_samples(lines, vcf.search_headers(lines))


def vcf_variants(spark: SparkSession, base: str) -> DataFrame:
    """Valid variant rows in file order with key and fixed fields."""
    lines = _lines(spark, base)
    headers = _headers(lines)
    return vcf.vcf_variants(lines, headers, _fixed(lines, headers))


def vcf_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Variant rows whose field count differs from the header's."""
    return vcf.vcf_quarantine(_lines(spark, base))


def vcf_calls(spark: SparkSession, base: str) -> DataFrame:
    """One coded call per valid row and sample, written as the calls table."""
    lines = _lines(spark, base)
    headers = _headers(lines)
    fixed = _fixed(lines, headers)
    write_table(vcf.vcf_quarantine(lines, headers, fixed), "quarantine")
    c = vcf.vcf_calls(lines, headers, fixed).select("file_name", "sample_id", "variant_ord", "variant_id", "gt", "code")
    return write_table(c, "calls")


def vcf_genotypes(spark: SparkSession, base: str) -> DataFrame:
    """One packed row of codes per sample, written as the genotype table."""
    lines = _lines(spark, base)
    g = to_genotypes(lines, _headers(lines)).select("file_name", "sample_id", "n_variants", "codes")
    return write_table(g, "genotypes")


def vcf_code_census(spark: SparkSession, base: str) -> DataFrame:
    """Calls per variant id and exact call text, with the code that text gets."""
    lines = _lines(spark, base)
    c = vcf.vcf_calls(lines, _headers(lines), numbered=False)
    return c.groupBy("variant_id", "gt").agg(F.first("code").alias("code"), F.count(F.lit(1)).alias("n_calls"))


def sample_call_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sample: calls per code, missing calls and the heterozygous share."""
    lines = _lines(spark, base)
    c = vcf.vcf_calls(lines, _headers(lines), numbered=False)
    g = c.groupBy("file_name", "sample_idx", "sample_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        *[F.sum(F.when(F.col("code") == k, 1).otherwise(0)).cast("long").alias(f"n_code{k}") for k in (1, 2, 3)],
        F.sum(F.when(is_missing_call(F.col("gt")), 1).otherwise(0)).cast("long").alias("n_missing"))
    return g.select("file_name", "sample_id", "n_calls", "n_code1", "n_code2", "n_code3", "n_missing",
                    (F.col("n_code2") / F.col("n_calls")).alias("het_share"))


def resize_codes(spark: SparkSession, base: str, n: int = DEFAULT_MAP[0] * DEFAULT_MAP[1]) -> DataFrame:
    """Each sample's codes repeated or cut cyclically to exactly n cells."""
    lines = _lines(spark, base)
    g = to_genotypes(lines, _headers(lines)).filter(F.col("n_variants") > 0)
    return g.select("file_name", "sample_id", resize_expr(F.col("codes"), n).alias("resized"))


def feature_maps(spark: SparkSession, base: str, height: int = DEFAULT_MAP[0], width: int = DEFAULT_MAP[1]
                 ) -> DataFrame:
    """Each sample's channel-first three-channel feature map at H x W."""
    lines = _lines(spark, base)
    g = to_genotypes(lines, _headers(lines)).filter(F.col("n_variants") > 0)
    return maps_of(g, height, width)


def panel_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Each VCF file's variant rows checked against the model panel."""
    lines = _lines(spark, base)
    headers = _headers(lines)
    return P.panel_agreement(vcf.vcf_variants(lines, headers, _fixed(lines, headers)),
                             read_table(spark, base, "panel_variants"), headers)


# --- trait sheets ---------------------------------------------------------------------------------

def _values(spark, base):
    return ph.phenotype_values(read_table(spark, base, "phenotype_rows"), _traits(spark, base))


def _encoded(spark, base):
    return D.encode_traits(spark, read_table(spark, base, "phenotype_rows"), _traits(spark, base))


def phenotype_values(spark: SparkSession, base: str) -> DataFrame:
    """One parsed value per sheet row and configured trait, with its status; numeric texts that
    do not parse are reported with their row and trait in the invalid-values table."""
    v = _values(spark, base)
    write_table(ph.invalid_values(v), "invalid_values")
    return v


def level_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Quality-trait levels numbered by first appearance, written as the level table."""
    from traitcast.operators.dictionaries import level_dictionary as fit
    return write_table(fit(_values(spark, base)), "levels")


def range_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Quantity-trait ranges over all parsed values, written as the range table."""
    from traitcast.operators.dictionaries import range_dictionary as fit
    return write_table(fit(spark, _values(spark, base), _traits(spark, base)), "ranges")


def normalize_traits(spark: SparkSession, base: str) -> DataFrame:
    """Quantity-trait values scaled to [0, 1] with the fitted range."""
    from traitcast.operators.dictionaries import normalize, range_dictionary as fit
    v = _values(spark, base)
    return normalize(v, fit(spark, v, _traits(spark, base)))


def encode_traits(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Training labels for every configured trait; both dictionaries are kept in the folder of the run ``run_id``
    (default: a new one)."""
    enc = _encoded(spark, base)
    if output_root(spark) is not None:
        folder = run_folder(spark, run_id or uuid.uuid4().hex[:12])
        enc.levels.write.parquet(f"{folder}/levels")
        enc.ranges.write.parquet(f"{folder}/ranges")
    return enc.labels


def align_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labelled sheet rows joined to genotyped samples by exact accession id."""
    return alignment.align(alignment.labelled_rows(_values(spark, base)), vcf_samples(spark, base))


def orphan_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labelled sheet rows whose accession has no genotypes."""
    return alignment.orphans(alignment.labelled_rows(_values(spark, base)), vcf_samples(spark, base))


def label_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per trait: usable labels and how many of them have genotypes."""
    return D.label_coverage(spark, _values(spark, base), vcf_samples(spark, base), _traits(spark, base))


def class_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows per level of each quality trait, before and after alignment, with training quotas."""
    return D.class_sizes(spark, _encoded(spark, base), vcf_samples(spark, base), _traits(spark, base))


def repeated_accessions(spark: SparkSession, base: str) -> DataFrame:
    """Accessions on several sheet rows and whether their values disagree."""
    return D.repeated_accessions(_values(spark, base))


def _aligned(spark, base):
    enc = _encoded(spark, base)
    return D.aligned_labels(enc, vcf_samples(spark, base))


def random_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Exact-size seeded train/test split of each quantity trait's aligned rows."""
    a = _aligned(spark, base).filter(F.col("kind") == ph.QUANTITY)
    fr = ph.traits_frame(spark, _traits(spark, base))
    return splits.random_split(a, fr, seed).select("trait", "row_id", "split")


def stratified_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Seeded split of each quality trait's aligned rows with exact per-class quotas."""
    a = _aligned(spark, base).filter(F.col("kind") == ph.QUALITY).withColumn("class", F.col("label").try_cast("int"))
    fr = ph.traits_frame(spark, _traits(spark, base))
    return splits.stratified_split(a, fr, seed).select("trait", "row_id", "class", "split")


def build_training_set(spark: SparkSession, base: str, seed: int = 42, drop_orphans: bool = False) -> DataFrame:
    """Each trait's aligned, labelled, split rows, written as the dataset table.

    Labelled accessions without genotypes are written to the orphans table first; the job
    fails on them unless ``drop_orphans``."""
    rows, lines, traits = read_table(spark, base, "phenotype_rows"), _lines(spark, base), _traits(spark, base)
    enc = D.encode_traits(spark, rows, traits)
    lab = enc.labels.filter(F.col("label").isNotNull()).select("trait", "row_id", "acid")
    write_table(alignment.orphans(lab, vcf.vcf_samples(lines)), "orphans")
    ds = D.build_training_set(spark, rows, lines, traits, seed, drop_orphans)
    return write_table(ds, "dataset")


def training_features(spark: SparkSession, base: str, height: int = DEFAULT_MAP[0], width: int = DEFAULT_MAP[1],
                      seed: int = 42, drop_orphans: bool = False) -> DataFrame:
    """The training and test rows of ``build_training_set`` with their samples' feature maps.

    Maps are built row by row as the result is read; only packed codes are stored and shuffled."""
    lines = _lines(spark, base)
    genotypes = write_table(to_genotypes(lines, _headers(lines)), "genotypes")
    return D.attach_features(build_training_set(spark, base, seed, drop_orphans), genotypes, height, width)


def assign_batches(spark: SparkSession, base: str, batch_size: int = 20, seed: int = 42) -> DataFrame:
    """Mini-batches of each trait's training rows for every epoch, reshuffled per epoch."""
    ds = D.build_training_set(spark, read_table(spark, base, "phenotype_rows"), _lines(spark, base),
                              _traits(spark, base), seed, True)
    tr = ds.filter(F.col("split") == "train")
    return splits.assign_batches(tr, read_table(spark, base, "trait_config"), batch_size, seed)


def trait_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of each quantity trait's parsed sheet values."""
    v = _values(spark, base).filter((F.col("kind") == ph.QUANTITY) & (F.col("status") == "ok"))
    g = v.groupBy("trait").agg(F.percentile_approx("value", list(TRAIT_QUANTILES), QUANTILE_ACCURACY).alias("_q"),
                               F.count("value").alias("n_values"))
    ps = F.array(*[F.lit(p) for p in TRAIT_QUANTILES])
    return g.select("trait", F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("q"))).alias("z"),
                    "n_values").select("trait", "z.p", "z.q", "n_values")


# --- stored models and prediction -----------------------------------------------------------------

def active_models(spark: SparkSession, base: str) -> DataFrame:
    """The highest stored version of each trait's model with its dictionary summary."""
    return P.active_model_summary(read_table(spark, base, "trait_models"))


def resolve_traits(spark: SparkSession, base: str, names: list[str] | None = None,
                   skip_unknown: bool = False) -> DataFrame:
    """Requested trait names routed to their model kind; unknown names fail unless skipped."""
    names = names if names is not None else [t.name for t in _traits(spark, base)]
    r = P.resolve_traits(spark, read_table(spark, base, "trait_models"), names)
    P.check_known(r, skip_unknown)
    return r


def score_models(spark: SparkSession, base: str, batch_size: int = 256) -> DataFrame:
    """Raw output vectors of every stored model version on every genotyped sample."""
    lines = _lines(spark, base)
    g = write_table(to_genotypes(lines, _headers(lines)), "genotypes")
    from traitcast.operators.scoring import score_models as run
    return run(g, read_table(spark, base, "trait_models"), batch_size)


def _predictions(spark, base, batch_size=256):
    lines = _lines(spark, base)
    g = write_table(to_genotypes(lines, _headers(lines)), "genotypes")
    return P.predict(g, read_table(spark, base, "trait_models"), _traits(spark, base), batch_size)


def predict_traits(spark: SparkSession, base: str, batch_size: int = 256, trait_names: list[str] | None = None) -> DataFrame:
    """The named traits (default: all configured) predicted for every genotyped sample; the CSV result file is written."""
    lines = _lines(spark, base)
    headers = _headers(lines)
    fixed = _fixed(lines, headers)
    write_table(vcf.vcf_quarantine(lines, headers, fixed), "quarantine")
    write_table(P.panel_agreement(vcf.vcf_variants(lines, headers, fixed), read_table(spark, base, "panel_variants"),
                                  headers), "panel_agreement")
    traits = chosen_traits(_traits(spark, base), trait_names)
    genotypes = write_table(to_genotypes(lines, headers), "genotypes")
    preds = write_table(P.predict(genotypes, read_table(spark, base, "trait_models"), traits,
                                  batch_size), "predictions")
    if output_root(preds.sparkSession) is None:
        preds = preds.persist()
    root = output_root(spark)
    if root is not None:
        P.write_prediction_csv(P.prediction_table(preds, traits), f"{root}/traitcast/result-{uuid.uuid4().hex[:12]}")
    return preds


def _model_order(spark, base, traits: list[ph.Trait]) -> list[ph.Trait]:
    """Traits in model-store order (first model id of each trait); traits without a model last."""
    first = {r["trait"]: r["m"] for r in read_table(spark, base, "trait_models").groupBy("trait").agg(
        F.min("model_id").alias("m")).collect()}
    big = max(first.values(), default=0) + 1
    return sorted(traits, key=lambda t: (first.get(t.name, big), traits.index(t)))


def prediction_table(spark: SparkSession, base: str) -> DataFrame:
    """Predictions pivoted to one row per sample and one column per trait (written as CSV).

    Trait columns follow the model store's order, so the file layout does not depend on the
    order of the trait selection."""
    traits = _model_order(spark, base, _traits(spark, base))
    t = P.prediction_table(_predictions(spark, base), traits)
    root = output_root(spark)
    if root is not None:
        path = f"{root}/traitcast/result-{uuid.uuid4().hex[:12]}"
        P.write_prediction_csv(t, path)
        return t.sparkSession.read.options(header=True, **P.CSV_TEXT).schema(t.schema).csv(path)
    return t


def prediction_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distribution of predicted quantity-trait values over all samples."""
    v = _predictions(spark, base).filter(F.col("value").isNotNull())
    g = v.groupBy("trait").agg(
        F.percentile_approx("value", list(PREDICTION_QUANTILES), QUANTILE_ACCURACY).alias("_q"),
        F.count("value").alias("n_samples"), F.avg("value").alias("mean"))
    ps = F.array(*[F.lit(p) for p in PREDICTION_QUANTILES])
    return g.select("trait", F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("q"))).alias("z"),
                    "n_samples", "mean").select("trait", "z.p", "z.q", "n_samples", "mean")


def _typed(spark, base, keep_missing: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Samples, genotypes and variants of the VCF files."""
    lines = _lines(spark, base)
    headers = _headers(lines)
    variants = write_table(vcf.vcf_variants(lines, headers, _fixed(lines, headers)), "variants")
    return vcf.vcf_samples(lines, headers), write_table(to_genotypes(lines, headers, keep_missing), "genotypes"), variants


def _by_panel(spark, base) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Samples, genotypes and variants of the VCF files, and the model panels."""
    return *_typed(spark, base), N.model_panels(read_table(spark, base, "panel_variants"))


def _listed_variants(spark, base) -> DataFrame:
    """``variant_key, variant_id`` of all panel variants."""
    return read_table(spark, base, "panel_variants").select(
        "variant_key", F.concat("chrom", F.lit("_"), F.col("pos").cast("string")).alias("variant_id"))


def model_panel_join(spark: SparkSession, base: str, trait_names: list[str] | None = None) -> DataFrame:
    """Predictions from VCF files whose variants differ from the models' panel, aligned to it first.

    A panel variant that a file lacks counts as a missing call; each file's absent variants and the
    predictions are written as tables."""
    _, genotypes, variants, panels = _by_panel(spark, base)
    absent, predicted = N.predict_by_panel(genotypes, variants, panels, read_table(spark, base, "trait_models"),
                                           chosen_traits(_traits(spark, base), trait_names))
    write_table(absent, "absent_variants")
    return write_table(predicted, "panel_predictions")


def validate_models(spark: SparkSession, base: str) -> DataFrame:
    """Every stored model version measured against the trait sheets' values of genotyped samples."""
    samples, genotypes, variants, panels = _by_panel(spark, base)
    models = read_table(spark, base, "trait_models")
    _, predicted = N.score_by_panel(genotypes, variants, panels, models)
    return write_table(N.validate_models(models, write_table(predicted, "model_predictions"), _values(spark, base), samples),
                       "model_validation")


def select_accessions(spark: SparkSession, base: str, weights: dict[str, float] | None = None,
                      accepted: dict[str, list[str]] | None = None, k: int = 100) -> DataFrame:
    """The ``k`` best breeding candidates among all genotyped samples, by a weighted index of predicted traits.

    ``weights`` are per quantity trait, ``accepted`` levels per quality trait. Only these traits are predicted. The
    chosen samples are also written as CSV with their predictions."""
    weights = {"seed_protein": 1, "yield_deviation": 1} if weights is None else weights
    accepted = {"cyst_resistance": ["R", "MR"]} if accepted is None else accepted
    models = read_table(spark, base, "trait_models")
    traits = wanted_traits(P.active_models(models), weights, accepted)
    _, genotypes, variants, panels = _by_panel(spark, base)
    _, predicted = N.predict_by_panel(genotypes, variants, panels, models, traits)
    table = write_table(P.prediction_table(predicted, traits), "candidate_traits")
    chosen = write_table(rank_samples(table, weights, accepted, k), "selection")
    root = output_root(spark)
    if root is not None:
        P.write_prediction_csv(chosen.select("rank", "index_value", *table.columns).coalesce(1).sortWithinPartitions("rank"),
                               f"{root}/traitcast/selection-{uuid.uuid4().hex[:12]}.csv")
    return chosen.select("rank", "file_name", "sample_id", "index_value")


def population_structure(spark: SparkSession, base: str, k: int = 10, axes_path: str | None = None) -> DataFrame:
    """Each sample's place on the ``k`` main axes of genetic variation, to see groups among the samples.

    The axes are written to ``axes_path`` (default: a new table), from where ``place_on_axes`` reads them."""
    _, genotypes, variants = _typed(spark, base, keep_missing=True)
    path = axes_path or work_path(spark, "axes")
    main_axes(genotypes, variants, _listed_variants(spark, base), k).write.mode("errorifexists").parquet(path)
    return write_table(place_samples(genotypes, variants, spark.read.parquet(path)), "population_structure")


def place_on_axes(spark: SparkSession, base: str, axes_path: str) -> DataFrame:
    """The samples of a later cohort on the axes that ``population_structure`` stored for an earlier one."""
    _, genotypes, variants = _typed(spark, base, keep_missing=True)
    return place_samples(genotypes, variants, spark.read.parquet(axes_path))


def per_variant_effects(spark: SparkSession, base: str, share: float = 0.05) -> DataFrame:
    """What each variant and code adds to every stored model's scores, ranked by effect within the model."""
    return N.variant_effects(read_table(spark, base, "trait_models"),
                             N.model_panels(read_table(spark, base, "panel_variants")), share)


def variant_associations(spark: SparkSession, base: str) -> DataFrame:
    """Test of every trait against every panel variant: which variants carry signal and belong in the panel."""
    samples, genotypes, variants = _typed(spark, base, keep_missing=True)
    listed = _listed_variants(spark, base)
    panel = write_table(N.numbered(listed), "panel")
    tests = A.variant_associations(_values(spark, base), samples, genotypes, variants, panel, _traits(spark, base))
    return write_table(tests.join(panel, "variant_idx").join(listed, "variant_id").select(
        "trait", "variant_key", "variant_id", "n", "n_codes", "statistic", "df1", "df2", "p_value"), "associations")


def cohort_call_rates(spark: SparkSession, base: str, max_missing: float = 0.1) -> DataFrame:
    """Shares of missing calls and of each code per file and variant; flags weak panel variants."""
    return N.call_rates(_lines(spark, base), N.model_panels(read_table(spark, base, "panel_variants")), max_missing)


# --- logged model outputs -------------------------------------------------------------------------

def _summary(spark, base):
    """Counts and sums of the logged outputs, stored so that these are read once."""
    return write_table(M.summarise_outputs(read_table(spark, base, "eval_outputs"), _kinds(spark, base)), "output_summary")


def decode_classes(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class index of each logged quality-trait output (first maximum wins)."""
    o = M.with_kind(M.dedupe_outputs(read_table(spark, base, "eval_outputs"), ["output_id", "run_name", "trait",
                                                                                 "scores"]), _kinds(spark, base))
    o = o.filter(F.col("kind") == ph.QUALITY)
    return o.select("output_id", "run_name", "trait", argmax(F.col("scores")).alias("pred_idx"))


def denormalize_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Logged quantity outputs and labels mapped back to trait units with the active model's range."""
    a = P.active_models(read_table(spark, base, "trait_models")).filter(F.col("range_min").isNotNull())
    r = F.broadcast(a.select("trait", "range_min", "range_max"))  # one row per stored trait
    o = M.dedupe_outputs(read_table(spark, base, "eval_outputs"), ["output_id", "trait", "label", "scores"]).join(
        r, "trait")
    s0 = F.get(F.col("scores"), 0).cast("double")
    lo, hi = F.col("range_min"), F.col("range_max")
    return o.select("output_id", "trait", F.when(~F.isnan(s0), denormalize(s0, lo, hi)).alias("value"),
                    denormalize(F.col("label"), lo, hi).alias("truth"))


def epoch_losses(spark: SparkSession, base: str) -> DataFrame:
    """Per run, trait, epoch and phase: the unweighted mean of batch mean losses."""
    return M.epoch_losses(_summary(spark, base))


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Test smooth L1, MSE and Pearson r per run, quantity trait and epoch."""
    return M.regression_metrics(_summary(spark, base))


def class_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy and macro precision, recall and F1 per run, quality trait and epoch."""
    return M.class_metrics(_summary(spark, base))


def prefix_class_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Class metrics averaged over growing batch prefixes, as the training loop reports them."""
    return M.prefix_class_metrics(_summary(spark, base))


def regression_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Epochs at which a quantity run saves: r not null and r >= the best so far (from 0)."""
    r = M.regression_metrics(_summary(spark, base)).select("run_name", "trait", "epoch", "r")
    return save_marks(r, ["run_name", "trait"], "r", strict=False).select(
        "run_name", "trait", F.col("epoch").cast("int").alias("epoch"), "r", "saved", "best_so_far")


def class_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Epochs at which a quality run saves: mean of four metrics strictly above the best so far."""
    c = M.class_metrics(_summary(spark, base)).withColumn("score", class_score_mean())
    return save_marks(c, ["run_name", "trait"], "score", strict=True).select(
        "run_name", "trait", F.col("epoch").cast("int").alias("epoch"), "score", "saved")


def best_epoch_records(spark: SparkSession, base: str) -> DataFrame:
    """One record per run and trait with all values at its best epoch, written as a table."""
    return write_table(E.best_epoch_records(E.epoch_history(_summary(spark, base))), "best_epochs")


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Dense confusion counts of each quality run at its best epoch."""
    s = _summary(spark, base)
    return M.confusion_matrix(s, E.best_epoch_records(E.epoch_history(s)))


def confusion_rates(spark: SparkSession, base: str) -> DataFrame:
    """Row-normalised confusion with the rounded percent label."""
    return M.confusion_rates(confusion_matrix(spark, base))


def evaluate_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch history with save marks and best flags; best records and confusion are written too."""
    out = E.evaluate_runs(_summary(spark, base))
    history = write_table(out["history"], "history")
    write_table(out["best"], "best_epochs")
    write_table(out["confusion"], "confusion")
    return history


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per logged run and trait: epochs, samples per phase, outputs, repeats and time span."""
    return E.run_summary(read_table(spark, base, "eval_outputs"))


def best_run_per_trait(spark: SparkSession, base: str) -> DataFrame:
    """The run and epoch whose evaluated model scores best for each trait."""
    best = E.best_epoch_records(E.epoch_history(_summary(spark, base)))
    return E.best_run_per_trait(best, _kinds(spark, base))


def upsert_eval_outputs(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge the logged outputs into the clean outputs table at ``table_path`` (default: a new one), keyed by output_id."""
    from traitcast.plans.outputs import merge_outputs_job
    return merge_outputs_job(spark, read_table(spark, base, "eval_outputs"), table_path)


# --- training logs --------------------------------------------------------------------------------

def _log_history(spark, base):
    return log_history(read_table(spark, base, "training_logs"), _kinds(spark, base))


def training_log_history(spark: SparkSession, base: str) -> DataFrame:
    """Per file, trait and epoch history parsed from raw training logs, written as a table."""
    return write_table(_log_history(spark, base), "log_history")


def learning_curves(spark: SparkSession, base: str) -> DataFrame:
    """Loss and metric series per log file and trait by epoch, in long form."""
    return R.learning_curves(_log_history(spark, base), _kinds(spark, base))


def compare_runs(spark: SparkSession, base: str) -> DataFrame:
    """Test loss and metrics by epoch, averaged per cohort size, side by side."""
    return R.compare_runs(_log_history(spark, base), _kinds(spark, base))


def metric_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Min and max of the loss and metric groups per trait, per file and overall."""
    return R.metric_envelope(_log_history(spark, base), _kinds(spark, base))


def log_best_epochs(spark: SparkSession, base: str) -> DataFrame:
    """Best epoch per log file and trait with its values."""
    return R.log_best_epochs(_log_history(spark, base), _kinds(spark, base))


def log_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Epochs at which each logged run would have saved its model."""
    return R.log_checkpoints(_log_history(spark, base), _kinds(spark, base))


def training_report(spark: SparkSession, base: str) -> DataFrame:
    """History, learning curves, envelopes and the cohort comparison from one parse; returns the comparison."""
    kinds = _kinds(spark, base)
    history = write_table(_log_history(spark, base), "log_history")
    write_table(R.learning_curves(history, kinds), "learning_curves")
    write_table(R.metric_envelope(history, kinds), "metric_envelope")
    return write_table(R.compare_runs(history, kinds), "compare_runs")


# --- training -------------------------------------------------------------------------------------

def _train(spark, base, traits, run_id=None, **params) -> tuple[str, DataFrame]:
    """Train on the stored tables, whose sheets are known to list accessions without genotypes."""
    folder = run_folder(spark, run_id or uuid.uuid4().hex[:12])
    history = train_run(spark, _lines(spark, base), read_table(spark, base, "phenotype_rows"), traits, folder,
                        drop_orphans=True, **params)
    return folder, history


def _trait_of_kind(spark, base, name: str, kind: str) -> list[ph.Trait]:
    traits = chosen_traits(_traits(spark, base), [name])
    if traits[0].kind != kind:
        raise ValueError(f"{name!r} is not of kind {kind!r}")
    return traits


def fit_quantity_trait(spark: SparkSession, base: str, trait: str = "seed_protein", height: int = 206,
                       width: int = 206, epochs: int = 5, batch_size: int = 20, seed: int = 42) -> DataFrame:
    """Fit a linear head to one quantity trait; per-epoch losses, test MSE and r."""
    _, h = _train(spark, base, _trait_of_kind(spark, base, trait, ph.QUANTITY), height=height, width=width,
                  epochs=epochs, batch_size=batch_size, seed=seed)
    return h.select("trait", "epoch", "train_loss", "test_loss", "mse", "r")


def fit_quality_trait(spark: SparkSession, base: str, trait: str = "flower_color", height: int = 206,
                      width: int = 206, epochs: int = 5, batch_size: int = 20, seed: int = 42) -> DataFrame:
    """Fit a linear multi-class head to one quality trait; per-epoch losses and test class metrics."""
    _, h = _train(spark, base, _trait_of_kind(spark, base, trait, ph.QUALITY), height=height, width=width,
                  epochs=epochs, batch_size=batch_size, seed=seed)
    return h.select("trait", "epoch", "train_loss", "test_loss", "acc", "precision", "recall", "f1")


def train_traits(spark: SparkSession, base: str, height: int = 206, width: int = 206, batch_size: int = 20,
                 seed: int = 42, run_id: str | None = None) -> DataFrame:
    """Train one head per configured trait for its configured epochs; history with save marks.

    Models, dictionaries, variant list, labels, history, best epochs and confusion are stored as one run."""
    _, h = _train(spark, base, _traits(spark, base), run_id, height=height, width=width, batch_size=batch_size,
                  seed=seed)
    return h.select("trait", "epoch", "train_loss", "test_loss", "mse", "r", "acc", "precision", "recall", "f1",
                    "saved")


def train_and_predict(spark: SparkSession, base: str, run_id: str | None = None, trait_names: list[str] | None = None,
                      height: int = 206, width: int = 206, seed: int = 42) -> DataFrame:
    """Train the named traits (default: all configured), store the run, and predict every sample from it.

    The result is also written as CSV in the run's folder, one row per sample and one column per trait.
    For VCF and sheet files instead of tables, pass ``read_vcf`` and ``read_trait_sheets`` to ``train_run``."""
    traits = chosen_traits(_traits(spark, base), trait_names)
    folder, _ = _train(spark, base, traits, run_id, height=height, width=width, seed=seed)
    predict_from_run(spark, folder, traits).write.parquet(f"{folder}/predictions")
    out = spark.read.parquet(f"{folder}/predictions")
    P.write_prediction_csv(P.prediction_table(out, traits), f"{folder}/result")
    return out


def predict_run(spark: SparkSession, base: str, run_id: str, trait_names: list[str] | None = None) -> DataFrame:
    """Predict the samples of an earlier training run with its models, without training again."""
    return predict_from_run(spark, run_folder(spark, run_id), chosen_traits(_traits(spark, base), trait_names))


def _experiment(spark, base, trait_names, run_id, seed) -> tuple:
    """The wanted traits, a run's folder and the training data stored there."""
    traits = chosen_traits(_traits(spark, base), trait_names)
    folder = run_folder(spark, run_id or uuid.uuid4().hex[:12])
    return traits, folder, training_data(spark, _lines(spark, base), read_table(spark, base, "phenotype_rows"), traits, folder,
                                         seed, drop_orphans=True)


def cohort_size_study(spark: SparkSession, base: str, trait_names: list[str] | None = None,
                      sizes: tuple[int, ...] = (2000, 5000, 8000, 10000), height: int = 206, width: int = 206,
                      epochs: int | None = None, batch_size: int = 20, seed: int = 42, run_id: str | None = None) -> DataFrame:
    """Train the named traits on cohorts of growing size: would genotyping more lines still help?

    Every cohort is tested on the same rows; the largest one has all rows of its trait."""
    traits, folder, data = _experiment(spark, base, trait_names, run_id, seed)
    return study_sizes(spark, data, traits, sizes, folder, height, width, epochs, batch_size, seed)


def cross_validate_traits(spark: SparkSession, base: str, trait_names: list[str] | None = None, k: int = 5,
                          height: int = 206, width: int = 206, epochs: int | None = None, batch_size: int = 20, seed: int = 42,
                          run_id: str | None = None) -> DataFrame:
    """Predict each labelled sample with a model trained without it: how well do the traits follow from genotypes?"""
    traits, folder, data = _experiment(spark, base, trait_names, run_id, seed)
    return cross_validate(spark, data, traits, k, folder, height, width, epochs, batch_size, seed)


# --- streaming ------------------------------------------------------------------------------------
# With the ``state_path`` of an earlier call, a job goes on where that one stopped.

def vcf_stream_ingest(spark: SparkSession, base: str, state_path: str | None = None) -> DataFrame:
    """Stream the VCF line files of ``base`` into the calls table (and quarantine); returns the calls."""
    from traitcast.streaming.vcf_ingest import ingest_vcf_stream
    job = ingest_vcf_stream(spark, base, state_path or work_path(spark, "vcf_stream"))
    return job.calls(spark)


def eval_stream_history(spark: SparkSession, base: str, state_path: str | None = None) -> DataFrame:
    """Stream the logged outputs of ``base`` into an upserted per-epoch history; returns the history."""
    from traitcast.streaming.eval_history import follow_eval_outputs
    job = follow_eval_outputs(spark, base, _kinds(spark, base), state_path or work_path(spark, "eval_stream"))
    return job.result(spark)


def log_stream_history(spark: SparkSession, base: str, state_path: str | None = None) -> DataFrame:
    """Stream the training-log lines of ``base`` into an upserted history; returns the history."""
    from traitcast.streaming.log_history import follow_training_logs
    job = follow_training_logs(spark, base, _kinds(spark, base), state_path or work_path(spark, "log_stream"))
    return job.result(spark)
