"""Loading the workspace tables and finding the shared work folder.

Tables are one Parquet dataset each, named ``<name>.parquet`` inside a folder.
Reads stay lazy so that Catalyst can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The eight tables of the SQL workbench workspace.
WORKSPACE_TABLES = (
    "wide_rows",
    "dummy_rows",
    "staff",
    "product_docs",
    "user_docs",
    "long_texts",
    "message_log",
    "schema_columns",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the workspace."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names=WORKSPACE_TABLES) -> None:
    """Register each table as a temp view under its own name."""
    for name in names:
        load(spark, tables_dir, name).createOrReplaceTempView(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and streaming checkpoints.

    It is the folder configured as ``spark.checkpoint.dir``.  When a local
    session has none, a fresh local folder is created and set as the
    checkpoint folder so that later calls agree; on a cluster that is an
    error, since each machine would write to its own disk.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            folder = current
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="tablewright-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tablewright/{job}-{uuid.uuid4().hex}"
