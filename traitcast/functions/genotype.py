"""Column expressions for genotype calls: cleanup, recode, channels, resize, feature maps.

The recode rule (kept exactly, because stored models were trained on it):
the first three characters of a call decide; ``1/1`` and ``1|1`` give code 1,
``0/1`` and ``0|1`` give code 2, and everything else (``1|0``, ``0/0``,
missing, haploid, multi-allelic, empty or null) gives code 3. Annotations after
the genotype (``1|1:0.98``) and longer allele numbers (``1/10``) are cut off by
the three-character rule.

The three-channel encoding sets two of three bits per code:
code 1 -> (1, 1, 0), code 2 -> (1, 0, 1), code 3 -> (0, 1, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Call spellings, after cutting to three characters, that give codes 1 and 2.
HOM_ALT_CALLS = ("1/1", "1|1")
HET_CALLS = ("0/1", "0|1")


def clean_call(gt: Column) -> Column:
    """The first three characters of a call (drops ``:GQ`` style annotations)."""
    return F.substring(gt, 1, 3)


def genotype_code(gt: Column) -> Column:
    """Code 1, 2 or 3 of a raw call as a tinyint; null and unknown spellings give 3."""
    c = clean_call(gt)
    return (F.when(c.isin(*HOM_ALT_CALLS), F.lit(1))
            .when(c.isin(*HET_CALLS), F.lit(2))
            .otherwise(F.lit(3))).cast("tinyint")


def is_missing_call(gt: Column) -> Column:
    """True for an empty call or one that starts with '.' (``./.``, ``.|.``, ``.``)."""
    return F.coalesce((gt == F.lit("")) | gt.startswith("."), F.lit(True))


def resize_codes(codes: Column, n: int) -> Column:
    """Repeat or cut an array cyclically to exactly ``n`` cells: ``out[j] = codes[j mod M]``.

    Never pads; an empty array stays empty (there is nothing to repeat)."""
    m = F.size(codes)
    reps = F.when(m > 0, F.ceil(F.lit(n) / m)).otherwise(F.lit(0)).cast("int")
    return F.slice(F.flatten(F.array_repeat(codes, reps)), 1, n)


def channel(codes: Column, ch: int) -> Column:
    """Channel ``ch`` (0, 1, 2) of the three-channel encoding as a float array."""
    off = {0: 3, 1: 2, 2: 1}[ch]  # channel ch is 0 exactly for this code
    return F.transform(codes, lambda c: (c != F.lit(off)).cast("float"))


def feature_map(codes: Column, height: int, width: int) -> Column:
    """Channel-first float feature map of length 3*H*W from a sample's codes.

    Element ``ch*H*W + j`` is channel ``ch`` of ``codes[j mod M]``. Channels are
    encoded over the M codes first, then each channel is resized to H*W, so
    the per-element lambda runs over M elements only."""
    n = height * width
    return F.concat(*[resize_codes(channel(codes, ch), n) for ch in range(3)])
