"""Session preparation and storage locations.

Every job expects a UTC session (all stored times are UTC) and Python workers
that can import this package.  Stored tables and streaming checkpoints live in
shared storage: the folder named by ``spark.tickermood.storage.dir`` if set, else the
session's ``spark.checkpoint.dir``, else its ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "spark.tickermood.storage.dir"
_SHIPPED_CONF = "tickermood.package.shipped"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and, in local mode, make the package importable
    by the Python workers.  On a cluster the package is deployed with the job
    (``--py-files`` or an archive), like any other dependency."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.sparkContext.master.startswith("local"):
        _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if spark.conf.get(_SHIPPED_CONF, "") == "1":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tickermood-pkg-")
    archive = os.path.join(out_dir, "tickermood.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "1")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, if any.

    The configured folder is preferred over the context's own subfolder, which
    changes with every application and so cannot hold state across restarts.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir() or None


def settled(df: DataFrame) -> DataFrame:
    """The rows written once to the cluster's checkpoint folder and read from there, so
    that later steps neither repeat the work nor depend on the executors that did it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = checkpoint_dir(df.sparkSession)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="tickermood-checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def storage_root(spark: SparkSession) -> str:
    """Root folder for stored tables, quarantine tables and stream state."""
    explicit = spark.conf.get(STORAGE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/tickermood"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and (warehouse.startswith("file:") or "://" not in warehouse):
        raise ValueError(f"set {STORAGE_CONF} to a folder that all executors share")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return warehouse.rstrip("/") + "/tickermood"


#: Raised when a stored format or rule changes, so that older tables are left alone.
STORED_FORMAT = 3


def namespace_for(data_dir: str) -> str:
    """A stable namespace for the tables derived from one raw folder."""
    key = os.path.realpath(data_dir) if "://" not in data_dir else data_dir
    return "ns_" + hashlib.sha1(key.encode("utf-8")).hexdigest()[:12] + f"_v{STORED_FORMAT}"


def table_name(spark: SparkSession, data_dir: str, name: str) -> str:
    """Catalog name of a stored table derived from ``data_dir``, in a database of that folder's own."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace_for(data_dir)}")
    return f"{namespace_for(data_dir)}.{name}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a stored table derived from ``data_dir``."""
    return f"{storage_root(spark)}/{namespace_for(data_dir)}/{name}"
