"""Where jobs keep what they save between runs.

Saved outputs (the training matrix, the fitted tree, stream checkpoints and
state tables) live in a shared folder that every executor can reach.  The
cluster names that folder in ``spark.checkpoint.dir``; this module only reads
the setting.  In local mode, and only there, a session without the setting
gets a fresh private folder so that tests and notebooks work out of the box.

Each source folder gets its own sub-folder, named from a hash of its path, so
that outputs derived from different data never mix.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local master a new
    temporary folder is created and registered; on a cluster an unset value
    is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="fleetcast-")
    sc.setCheckpointDir(root)
    return root


def code_digest() -> str:
    """A digest of the library's source files.

    Saved outputs record it, so that outputs written by other code are
    rebuilt instead of reused.
    """
    global _CODE_DIGEST
    if _CODE_DIGEST is None:
        root = os.path.dirname(os.path.abspath(__file__))
        h = hashlib.sha1()
        for folder, _, names in sorted(os.walk(root)):
            for name in sorted(n for n in names if n.endswith(".py")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode("utf-8") + fh.read())
        _CODE_DIGEST = h.hexdigest()[:16]
    return _CODE_DIGEST


_CODE_DIGEST: str | None = None


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for saved outputs derived from ``tables_dir``.

    ``parts`` are appended as sub-folders, e.g. ``work_dir(s, d, "matrix")``.
    """
    norm = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(norm.rstrip("/")) or "tables"
    base = f"{checkpoint_root(spark)}/fleetcast/{name}-{tag}"
    return "/".join([base, *parts]) if parts else base


def new_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder nobody has used yet, so that earlier results stay readable."""
    return work_dir(spark, tables_dir, name, uuid.uuid4().hex)
