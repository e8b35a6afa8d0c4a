"""traitcast: genotype-to-trait prediction and training analytics on Apache Spark.

The package reads raw variant-call (VCF) text and trait sheets into DataFrames,
codes genotype calls, packs them per sample, builds feature maps, scores stored
per-trait models, assembles reproducible training and test sets, fits linear
heads with distributed mini-batch Adam, and turns logged model outputs and raw
training logs into history, checkpoint and report tables.

Sub-packages:

- ``sources``: readers for VCF text, trait sheets, training logs, stored models
  and the writers for their result tables.
- ``functions``: Column-level expressions (genotype codes, channel encoding,
  resizing, argmax, scaling, losses).
- ``operators``: DataFrame-to-DataFrame building blocks (transpose,
  dictionaries, alignment, splits, metrics, checkpoints, ordinals).
- ``plans``: end-to-end jobs (prediction, training, evaluation, reports).
- ``streaming``: Structured Streaming versions of ingest and history jobs.
"""

__version__ = "0.1.0"
