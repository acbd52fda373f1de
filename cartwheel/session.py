"""Session settings the jobs rely on, and where jobs keep their outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: zone-free timestamps are computed in UTC, ANSI
# arithmetic is on (so bad casts fail loudly unless a try_ function is used) and
# adaptive execution re-plans joins, partition counts and skewed partitions at
# runtime from measured shuffle sizes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

OUTPUT_DIR_CONF = "spark.cartwheel.output.dir"


def build_session(app_name: str = "cartwheel", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` unless the caller names an
    output folder with ``spark.cartwheel.output.dir``.  Nothing here falls
    back to a machine-local folder: on a cluster every executor must see it.
    """
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return out.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_CONF}) to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one input folder.

    Reruns over the same input land in the same folder, so an overwrite
    replaces the earlier run instead of adding to it.  The folder names the
    package version, so a stream restarted by a newer version does not resume
    from state an older version wrote.
    """
    from cartwheel import __version__

    tag = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(source) if "://" not in source else source).hex[:12]
    return f"{shared_dir(spark)}/cartwheel-{__version__}/{job}/{tag}"


def run_parallel(tasks: dict, workers: int = 8) -> dict:
    """Run independent driver-side steps (each submitting its own Spark jobs) at once.

    Spark schedules jobs from several threads of one application side by side,
    so small per-table jobs - validations, writes of independent tables - share
    the cluster instead of queueing.  Returns name -> result, or the exception a
    step raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    out = {}
    if not tasks:
        return out
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, fut in futures.items():
            try:
                out[name] = fut.result()
            except Exception as exc:  # reported to the caller per step
                out[name] = exc
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; storage errors are raised, not taken for "no"."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of what lies in a folder, to tell whether its tables changed."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hpath):
        return ()
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(hpath)))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
