"""Feature maps of many samples at once, built from packed codes in Arrow batches.

The values equal ``functions.genotype.feature_map``; NumPy fills whole maps where the column expression makes an
object of every cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitcast.session import ship_package

# Codes whose bit in channels 0, 1 and 2 is 0.
UNSET = (3, 2, 1)
# Cells sent back at once (8 MiB of floats).
SENT_CELLS = 1 << 21


def _maps(cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, SENT_CELLS // max(3 * cells, 1))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                out = np.empty((len(part), 3, cells), np.float32)
                for features, codes in zip(out, part.column("codes")):
                    repeated = np.resize(codes.values.to_numpy(zero_copy_only=False), cells)
                    for channel, code in zip(features, UNSET):
                        np.not_equal(repeated, code, out=channel, casting="unsafe")
                ends = np.arange(0, out.size + 1, 3 * cells, dtype=np.int32) if cells else np.zeros(len(part) + 1, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("file_name"), part.column("sample_id"), pa.ListArray.from_arrays(ends, out.ravel())],
                    ["file_name", "sample_id", "features"])
    return run


def feature_maps(genotypes: DataFrame, height: int, width: int) -> DataFrame:
    """``file_name, sample_id, features`` of samples with at least one code, at ``height`` x ``width``."""
    spark = genotypes.sparkSession
    ship_package(spark)
    # Packed codes of many samples fit one small partition, but their maps are hundreds of times larger. A given number
    # of partitions keeps adaptive execution from merging them.
    spread = genotypes.select("file_name", "sample_id", "codes").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name", "sample_id")
    return spread.mapInArrow(
        _maps(height * width), "file_name string, sample_id string, features array<float>")
