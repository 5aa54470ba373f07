"""Session-level helpers: shared work folders, checkpoints and path checks."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_SCHEME_SEP = "://"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, the shared folder set by ``spark.checkpoint.dir``.

    When a local-mode session (a single machine, as in tests) names none, a
    private folder is made and set. On a cluster the setting must name shared
    storage, and its absence is an error: a folder on one machine would not
    be seen by the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="skyledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's outputs, beside the checkpoints.

    The folder itself is not created; writers create it.
    """
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"


def _location(path: str) -> tuple[str, str]:
    """The store a path names, empty if none, and its folder with a trailing '/', for containment checks."""
    store = ""
    if _SCHEME_SEP in path:
        store, _, path = path.split(_SCHEME_SEP, 1)[1].partition("/")
        path = f"/{path}"
    elif path.startswith("file:"):
        path = path[len("file:") :]
    # Glob characters end the fixed part of a pattern such as landing/*.json.
    for i, ch in enumerate(path):
        if ch in "*?[{":
            path = path[: path.rfind("/", 0, i) + 1]
            break
    return store, os.path.abspath(path).replace("//", "/").rstrip("/") + "/"


def _same_store(a: str, b: str) -> bool:
    """Whether two names can mean one store; one without a port means any port of its host."""
    (host_a, _, port_a), (host_b, _, port_b) = a.partition(":"), b.partition(":")
    return host_a.lower() == host_b.lower() and (port_a == port_b or not port_a or not port_b)


def paths_overlap(a: str, b: str) -> bool:
    """True when one path is the other or lies inside it.

    A path that names no store may be in any, as the session's default
    decides, so it overlaps with the same folder of a named store.
    """
    (store_a, folder_a), (store_b, folder_b) = _location(a), _location(b)
    if store_a and store_b and not _same_store(store_a, store_b):
        return False
    return folder_a.startswith(folder_b) or folder_b.startswith(folder_a)


def refuse_overlap(inputs: str | list[str], outputs: str | list[str]) -> None:
    """Raise ValueError when an output would overwrite or sit inside an input."""
    ins = [inputs] if isinstance(inputs, str) else list(inputs)
    outs = [outputs] if isinstance(outputs, str) else list(outputs)
    for i in ins:
        for o in outs:
            if paths_overlap(i, o):
                raise ValueError(f"output path {o!r} overlaps input path {i!r}")


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_concurrently(actions: Sequence[Callable[[], None]]) -> None:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure.

    Jobs submitted from several threads share the cluster, so a job waiting
    on its slowest task leaves the other jobs' tasks free to run.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()
