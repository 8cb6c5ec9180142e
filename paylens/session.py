"""Spark session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from paylens.sources.documents import PARSE_CONF

# Settings every job of the library expects. Adaptive execution re-plans joins
# and partition counts from measured sizes; the UTC session zone keeps landing
# timestamps stable across machines.
SESSION_CONF = {
    **PARSE_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_CONF` to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "paylens", **extra: str) -> SparkSession:
    """A session with the library's settings; ``extra`` adds or overrides any."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment, and an unset value is an
    error. ``fallback`` is installed only when the session has none. A
    single-machine session (``local`` master) with neither gets a fresh folder
    of its own, since there every folder is shared by all of its executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if fallback is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the cluster")
        fallback = tempfile.mkdtemp(prefix="paylens-")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback
