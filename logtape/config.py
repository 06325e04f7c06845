"""Shared settings: the Avro data source name, table loading and work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark's Avro data source, named by class so that it loads without the short name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Largest registry that is collected to the driver and shipped to tasks.
MAX_REGISTRY_ROWS = 100_000
MAX_REGISTRY_BYTES = 64 * 1024 * 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that land intermediate tables, archives, sinks or stream checkpoints
    put them here, so they survive the loss of an executor and never sit on a
    machine-local disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return f"{base.rstrip('/')}/logtape/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers once per application.

    Jobs run Arrow-batched Python functions from this package inside tasks.
    On a cluster the package ships with the job (``--py-files`` or an
    installed wheel) and nothing is done here. When the checkpoint folder is a
    plain file system path, as in local runs and tests, the package is zipped
    into a fresh folder under it and handed to ``addPyFile``.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base or ("://" in base and not base.startswith("file:")):
        _SHIPPED.add(app)
        return
    folder = work_dir(spark, "pyfiles").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "logtape.zip")
    package = os.path.dirname(os.path.abspath(__file__))
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
