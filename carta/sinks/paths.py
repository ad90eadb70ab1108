"""Where jobs write, and how a finished output is published.

Jobs write under a shared base folder that every executor can reach: the session
setting ``carta.output.dir`` if present, else the cluster's checkpoint folder
(``spark.checkpoint.dir`` / ``SparkContext.getCheckpointDir()``), else a
``carta-output`` folder in the SQL warehouse.  Each run takes
a fresh sub-folder, so retries and concurrent runs never overwrite each other.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_SETTING = "carta.output.dir"


def base_dir(spark: SparkSession) -> str:
    base = spark.conf.get(OUTPUT_SETTING, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/carta-output"
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base_dir(spark)}/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish_single_file(spark: SparkSession, folder: str, target: str, suffix: str) -> None:
    """Move the one ``part-*`` file Spark wrote into ``folder`` to ``target``.

    The folder was written by this run with one partition; renaming is atomic on
    HDFS-like stores, so readers see either no file or the complete file.
    """
    fs, jfolder = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(jfolder) if s.getPath().getName().startswith("part-")]
    parts = [p for p in parts if p.getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    _, jtarget = _fs(spark, target)
    if not fs.rename(parts[0], jtarget):
        raise RuntimeError(f"could not publish {target}")
    fs.delete(jfolder, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if fs.exists(jdst):  # a rename would move the folder inside
        raise FileExistsError(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise RuntimeError(f"could not rename {src} to {dst}")


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a small folder to the new folder ``dst``."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    fs.mkdirs(jdst.getParent())
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, jsrc, fs, jdst, False, spark.sparkContext._jsc.hadoopConfiguration())


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created, once its contents are published."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
