"""Where the lake writes: zone tables, stream checkpoints and catalog names.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
(falling back to the session's warehouse folder when it is unset), so every
executor can reach them and they survive the loss of any one machine.  A lake
is identified by the landing folder it is built from, which keeps lakes built
from different inputs apart.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for derived data."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class Lake:
    """Location of one lake: ``<root>/<zone>/<entity>`` paths and a catalog database."""

    root: str
    database: str

    def path(self, zone: str, entity: str) -> str:
        return f"{self.root}/{zone}/{entity}"

    def table(self, entity: str) -> str:
        return f"`{self.database}`.`{entity}`"

    def child(self, name: str) -> "Lake":
        """A lake nested under this one, with its own catalog database."""
        safe = re.sub(r"[^0-9A-Za-z_]", "_", name)
        database = f"{self.database}_{safe}"
        if len(database) > 120:  # metastores limit names; the digest keeps long ones apart
            database = f"{database[:100]}_{_digest(database)}"
        return Lake(f"{self.root}/{name}", database)

    def fresh(self, name: str) -> "Lake":
        """A new, empty lake for one run (used by streams, whose progress is kept on disk)."""
        token = uuid.uuid4().hex[:12]
        return self.child(f"{name}_{token}")


def lake_for(spark: SparkSession, landing_dir: str, job: str | None = None) -> Lake:
    """The lake built from ``landing_dir``; one sub-lake per job keeps runs apart."""
    key = _digest(landing_dir.rstrip("/"))
    lake = Lake(f"{shared_root(spark)}/sensorlake/{key}", f"sensorlake_{key}")
    return lake.child(job) if job else lake


def ensure_database(spark: SparkSession, lake: Lake) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.database}`")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/sensorlake/_rdd_checkpoints")


def large_run_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of landing data on ``total_cores`` cores.

    Shuffles start with one partition per ``partition_bytes`` of input (at
    least two per core) and adaptive execution coalesces small ones, splits
    skewed ones and re-plans joins on measured sizes.  Streaming state goes to
    RocksDB.  Apply with ``SparkSession.builder.config(map=...)``.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    size = f"{partition_bytes // (1 << 20)}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
