"""Spark session helpers and the shared working folder.

Intermediate tables that must survive executor loss are written under the
folder named by ``spark.checkpoint.dir`` (a shared, cluster-visible location).
The library never invents a machine-local folder: callers that run without a
cluster (tests, local runs) set that option themselves before calling in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "traitcast", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, driver_memory: str = "16g") -> SparkSession:
    """A session configured the way the jobs expect: AQE on (runtime broadcast
    decisions, partition coalescing and skew-join splitting), UTC time, Arrow
    transfer for the pandas/Arrow kernels, and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # variant rows and genotypes can be long
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _shared_folder(spark: SparkSession) -> str | None:
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        return path.rstrip("/")
    d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/") if d else None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared working folder of this session: ``spark.checkpoint.dir``, or the folder set with
    ``SparkContext.setCheckpointDir``.

    Raises when neither is set: writing intermediate tables to a folder that only
    one machine sees would break as soon as a task runs elsewhere."""
    path = _shared_folder(spark)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder the whole cluster can read")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


# Folders that ``work_path`` named in this process.
_FRESH: set[str] = set()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared working folder for one job's output."""
    path = f"{checkpoint_dir(spark)}/traitcast/{name}-{uuid.uuid4().hex[:12]}"
    _FRESH.add(path)
    return path


def output_root(spark: SparkSession) -> str | None:
    """The shared working folder when one is configured, else None (result tables are then
    returned without being written)."""
    return _shared_folder(spark)


def write_table(df, name: str):
    """Write ``df`` as a Parquet table under the shared folder and return it read back.

    Writing cuts the lineage and makes the result survive executor loss. When
    no shared folder is configured the DataFrame is returned as is."""
    spark = df.sparkSession
    root = output_root(spark)
    if root is None:
        return df
    path = f"{root}/traitcast/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def delete_made(spark: SparkSession, folder: str, name: str) -> None:
    """Delete the table ``name`` in a ``folder`` that this process got from ``work_path``; any other folder is an error."""
    if folder not in _FRESH or ".." in name:
        raise ValueError(f"not made here: {folder}/{name}")
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``traitcast`` importable in Python workers, for the jobs that run NumPy in tasks.

    The package is zipped once per Spark application into a temporary folder of the driver, from where
    ``addPyFile`` has Spark distribute it to every executor."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="traitcast-"), f"traitcast-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
