"""Session settings and the shared work folder.

Jobs that write (tables, CSV folders, models, stream checkpoints) write below
the shared folder the cluster names in ``spark.checkpoint.dir``.  Each job run
takes a fresh sub-folder, so reruns never collide and nothing written earlier
is removed.  Only a local session without that setting gets a private folder
of its own, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
_OWN_FOLDERS: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder to write to"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared root."""
    return new_run_folder(f"{shared_root(spark)}/tillroll", job)


def new_run_folder(base: str, job: str) -> str:
    """A new, empty folder for one run of ``job`` below ``base``, owned by this run."""
    path = f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
    _OWN_FOLDERS.add(path)
    return path


def may_replace(path: str) -> bool:
    """Whether ``path`` lies in a run folder made by this process.

    Only such paths are ever overwritten; the library never removes data at a
    location it did not create in the same run.
    """
    return any(path == own or path.startswith(own + "/") for own in _OWN_FOLDERS)


def write_mode(path: str) -> str:
    """``overwrite`` inside this run's own folders, else fail if the path exists."""
    return "overwrite" if may_replace(path) else "errorifexists"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared root when unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tillroll/checkpoints")
