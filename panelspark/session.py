"""Where jobs write their tables, and session settings the library relies on."""

from __future__ import annotations

import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_shipping = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or from the SparkContext's checkpoint directory.
    Jobs write only below it, so every executor sees what another one wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_output(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/panelspark/{job}/{uuid.uuid4().hex}"


def stable_output(spark: SparkSession, job: str, key: str) -> str:
    """A folder for an artifact identified by ``key`` (for example a leaderboard), reused across runs."""
    return f"{checkpoint_root(spark)}/panelspark/{job}/{key}"


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was stored there; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def package_archive(folder: str) -> str:
    """Write this package's Python sources as one importable zip file into ``folder``."""
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(folder, "panelspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for base, _, names in os.walk(package_dir):
            for name in sorted(names):
                if name.endswith((".py", ".sql")):
                    path = os.path.join(base, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    return archive


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers (once per SparkContext).

    Operators that run Python on executors unpickle references to this package there. The
    sources go out as one zip with ``addPyFile``, so nothing has to be installed on the
    executors; an installed copy works too. The archive is only read by the process that
    submits the job, which serves it to the executors. Models fitted side by side share one
    context, so threads wait here until the first one has sent the archive.
    """
    import os
    import tempfile

    sc = spark.sparkContext
    with _shipping:
        if getattr(sc, "_panelspark_shipped", False):
            return
        sc.addPyFile(package_archive(os.path.realpath(tempfile.mkdtemp(prefix="panelspark-archive-"))))
        sc._panelspark_shipped = True
