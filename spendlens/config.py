"""Session-level settings shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    The folder is the one named by ``spark.checkpoint.dir``, which a cluster
    points at shared storage, or the session's checkpoint directory if one
    was set.  Only a local-mode session with neither gets a fresh private
    folder, so that single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="spendlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of the job ``name``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


#: Folders of the tables that ``materialize`` stored in this process, by the DataFrame it returned.
_folder_of: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_folders: dict[str, SparkSession] = {}


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage like ``checkpoint()``, and the result is a plain
    Parquet scan: unlike a checkpoint it carries no constraints inherited
    from the plan that produced it, so iterative jobs keep planning fast
    however many rounds they run.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _folder_of[stored], _folders[path] = path, spark
    return stored


def discard(*stored: DataFrame) -> None:
    """Remove tables returned by ``materialize`` that nothing will read any more."""
    for df in stored:
        _remove(_folder_of.pop(df))


def discard_all() -> None:
    """Remove all tables that jobs of this process stored on their way.

    Results that were not written elsewhere can't be read afterwards.
    """
    for path in list(_folders):
        _remove(path)
    _folder_of.clear()


def _remove(path: str) -> None:
    spark = _folders.pop(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
