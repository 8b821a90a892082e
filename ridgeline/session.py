"""Session construction and the shared output folder jobs write their side tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "ridgeline.output.dir"


def build_session(master: str = "local[8]", app: str = "ridgeline", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with AQE on, the UI off and UTC as the session zone.

    `checkpoint_dir` is only applied when given; on a cluster it comes from the cluster's
    own `spark.checkpoint.dir`, which must name a shared folder.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: `ridgeline.output.dir`, else the checkpoint dir."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint and spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task runs on this host, so a fresh scratch
        # folder here is shared by all of them.  Clusters must name a shared folder.
        checkpoint = tempfile.mkdtemp(prefix="ridgeline-")
        spark.sparkContext.setCheckpointDir(checkpoint)
        checkpoint = spark.sparkContext.getCheckpointDir() or checkpoint
    if not checkpoint:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or ridgeline.output.dir) "
            "to a folder every executor can reach")
    return checkpoint.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions that lack one."""
    shared_dir(spark)
    return spark.sparkContext.getCheckpointDir()


class Workspace:
    """Folder of side tables written by one run of one job.

    Each run gets its own sub-folder, so a rerun never overwrites an earlier run's output.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.root = f"{shared_dir(spark)}/ridgeline/{job}/{uuid.uuid4().hex[:12]}"
        self.written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> str:
        """Write `df` as Parquet and return its path."""
        path = self.path(name)
        df.write.mode(mode).parquet(path)
        self.written[name] = path
        return path

    def write_rows(self, rows: list[dict], name: str, schema=None) -> str:
        """Write a handful of driver-side report rows (counts, settings) as a table."""
        return self.write(self.spark.createDataFrame(rows, schema=schema), name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.written.get(name, self.path(name)))

    def checkpoint(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise `df` in the shared folder and continue from the written copy.

        Cuts the lineage, so a lost executor re-reads the table instead of recomputing it.
        """
        self.write(df, name)
        return self.read(name)
