"""Where jobs write intermediate tables, models and stream checkpoints.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so a lost
executor or a restarted job finds its files again. Only a session whose tasks all run
in this process may do without that setting.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Folders of intermediate tables that this process made and removes when it ends.
_scratch: list[str] = []


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        root = tempfile.mkdtemp(prefix="faultline-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/faultline-{name}-{uuid.uuid4().hex[:12]}"


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Like ``new_work_dir``, for tables that nothing needs after this process: results
    may read them until then, and the folder is removed when the process ends."""
    path = new_work_dir(spark, name)
    if not _scratch:
        atexit.register(_remove_scratch)
    _scratch.append(path)
    return path


def _remove_scratch() -> None:
    jvm = SparkContext._jvm
    if jvm is None:
        return
    try:
        for path in _scratch:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)
    except Exception as error:  # the JVM may be gone first; a file store's own expiry has to do then
        print(f"intermediate tables are left under {_scratch[0]}: {error}")
