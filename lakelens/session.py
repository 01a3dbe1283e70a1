"""Session construction and shared scratch locations.

Every job in the library runs on whatever ``SparkSession`` the caller hands it.
``build_session`` is a convenience for scripts and tests: it pins the settings
the jobs rely on (UTC session time, adaptive execution with skew handling,
Arrow transfer for the few Python paths) and leaves everything else to the
cluster's defaults.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Adaptive execution re-plans joins and coalesces
# shuffle partitions from measured sizes, and splits skewed join partitions.
CORE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "lakelens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's core settings.

    ``checkpoint_dir`` names the shared folder used to cut lineage and to hold
    job outputs; on a cluster it must be on storage every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in CORE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not _checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``) to storage every
    executor can reach; this raises when it is missing. A local-mode session,
    where driver and executors share one machine, gets a fresh temporary
    folder instead.
    """
    root = _checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    import tempfile

    local_root = tempfile.mkdtemp(prefix="lakelens-")
    spark.sparkContext.setCheckpointDir(local_root)
    return spark.sparkContext.getCheckpointDir() or local_root


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the session's shared checkpoint folder.

    The folder name ends in a random token, so concurrent or repeated runs never
    write into each other's output.
    """
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "lakelens", *parts, uuid.uuid4().hex])


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    The Arrow-batched steps (keyed combine, partition maps, publishers) run
    library code in Python workers. When the package is not installed on the
    executors, this zips it and adds it with ``addPyFile``, once per context.
    """
    import os
    import shutil
    import tempfile

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="lakelens-pkg-")
    archive = shutil.make_archive(
        os.path.join(base, "lakelens"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
