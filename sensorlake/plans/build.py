"""The six-table zone build, in dependency order, restartable.

Each stage reads the tables written before it (never their lineage), writes a
new version of its own table, points the catalog at it and then notes it as the
current one, with the run's id.  A restarted run with the same id keeps stages
whose current version is its own and redoes the rest; an interrupted write
leaves the version before it current.

A table has a fixed number of version folders, two unless set otherwise, which
are written in turn.  So the version before the current one stays readable, and
reruns take no more room.

::

    customer_landing       -> customer_trusted           (by email_bucket)
    accelerometer_landing  -> accelerometer_trusted      needs customer_trusted (by ingest_date)
    step_trainer_landing   -> step_trainer_trusted
                              customer_curated           needs customer_trusted, accelerometer_trusted
                              step_trainer_curated       needs step_trainer_trusted, customer_curated
                              machine_learning_curated   needs the three above
"""

from __future__ import annotations

import functools
import hashlib
import threading
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import storage
from sensorlake.plans import zones
from sensorlake.settings import Lake, lake_for
from sensorlake.schemas import ACCELEROMETER_LANDING, CUSTOMER_TRUSTED
from sensorlake.sources.sinks import register_table, sink_catalog_table
from sensorlake.sources.tables import Landing, landing_path


@dataclass(frozen=True)
class Stage:
    name: str
    zone: str
    needs: tuple[str, ...]
    build: Callable[[Landing, dict[str, DataFrame]], DataFrame]
    partition_by: tuple[str, ...] = ()


STAGES: tuple[Stage, ...] = (
    Stage("customer_trusted", "trusted", (),
          lambda land, t: zones.customer_trusted(land.customers, land.converted), ("email_bucket",)),
    Stage("accelerometer_trusted", "trusted", ("customer_trusted",),
          lambda land, t: zones.accelerometer_trusted(
              land.accelerometer, t["customer_trusted"], converted=land.converted), ("ingest_date",)),
    Stage("step_trainer_trusted", "trusted", (),
          lambda land, t: zones.step_trainer_trusted(land.steps, land.converted)),
    Stage("customer_curated", "curated", ("customer_trusted", "accelerometer_trusted"),
          lambda land, t: zones.customer_curated(t["customer_trusted"], t["accelerometer_trusted"])),
    Stage("step_trainer_curated", "curated", ("step_trainer_trusted", "customer_curated"),
          lambda land, t: zones.step_trainer_curated(t["step_trainer_trusted"], t["customer_curated"])),
    Stage("machine_learning_curated", "curated",
          ("step_trainer_trusted", "accelerometer_trusted", "customer_curated"),
          lambda land, t: zones.machine_learning_curated(
              t["step_trainer_trusted"], t["accelerometer_trusted"], t["customer_curated"])),
)

STAGE_BY_NAME = {s.name: s for s in STAGES}

# Declared schemas of the partitioned stages, so partition values keep their string type on read.
PARTITIONED_SCHEMAS = {"customer_trusted": CUSTOMER_TRUSTED, "accelerometer_trusted": ACCELEROMETER_LANDING}


def stages_for(targets: Iterable[str]) -> list[Stage]:
    """The targets and everything they need, in build order."""
    wanted: set[str] = set()

    def visit(name: str) -> None:
        if name not in wanted:
            wanted.add(name)
            for dep in STAGE_BY_NAME[name].needs:
                visit(dep)

    for t in targets:
        visit(t)
    return [s for s in STAGES if s.name in wanted]


#: Version folders of each table.  More of them keep a version readable through more rebuilds.
VERSIONS = 2

LANDING_FEEDS = ("customer_landing", "accelerometer_landing", "step_trainer_landing")

# One lock per lake root: threads of one process never build the same lake at once.
_LAKE_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


def _lake_lock(root: str) -> threading.RLock:
    with _LOCKS_GUARD:
        return _LAKE_LOCKS.setdefault(root, threading.RLock())


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the source that zone tables depend on, so tables built by other code are never reused."""
    h = hashlib.sha1()
    root = Path(__file__).resolve().parents[1]
    for f in sorted(f for part in ("*.py", "functions/*.py", "operators/*.py", "plans/*.py", "sources/*.py")
                    for f in root.glob(part)):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()


class ZoneBuild:
    """One run of the zone build over a landing folder into a lake."""

    @classmethod
    def current(cls, spark: SparkSession, landing_dir: str) -> "ZoneBuild":
        """The build of the shared lake for ``landing_dir`` as its inputs and this code stand now.

        Its run id digests the landing files and the library source: stages a
        build with the same id committed are current and can be reused.
        """
        feeds = [landing_path(landing_dir, f) for f in LANDING_FEEDS]
        run_id = hashlib.sha1((storage.fingerprint(spark, feeds) + code_version()).encode()).hexdigest()[:20]
        return cls(spark, Landing(spark, landing_dir), lake_for(spark, landing_dir), run_id)

    def __init__(self, spark: SparkSession, landing: Landing, lake: Lake, run_id: str | None = None,
                 versions: int = VERSIONS):
        if versions < 2:
            raise ValueError("a table needs two version folders, one to read and one to write")
        self.versions = versions
        self.spark = spark
        self.landing = landing
        self.lake = lake
        self.run_id = run_id or uuid.uuid4().hex
        self.tables: dict[str, DataFrame] = {}

    # -- versions -----------------------------------------------------------
    def _note(self, stage: str) -> str:
        return f"{self.lake.root}/_current/{stage}"

    def _current(self, stage: str) -> list[str]:
        """[version folder, id of the run that wrote it] of the stage's table, empty if it was never built."""
        return (storage.read_note(self.spark, self._note(stage)) or "").split()

    def _folder(self, stage: str, version: str) -> str:
        return f"{self.lake.path(STAGE_BY_NAME[stage].zone, stage)}/{version}"

    def location(self, stage: str) -> str | None:
        """Folder of the stage's current table, None if it was never built."""
        current = self._current(stage)
        return self._folder(stage, current[0]) if current else None

    def next_version(self, stage: str) -> str:
        """The version folder that the next write of the stage's table replaces."""
        current = self._current(stage)
        return f"v{(int(current[0][1:]) + 1) % self.versions}" if current else "v0"

    def completed(self, stage: str) -> bool:
        """True when the current table of ``stage`` is this run's."""
        return self._current(stage)[1:] == [self.run_id]

    # -- stages -------------------------------------------------------------
    def read(self, stage: str) -> DataFrame:
        s = STAGE_BY_NAME[stage]
        return self.spark.table(self.lake.table(s.name))

    def plan(self, stage: str) -> DataFrame:
        """The stage's output as a plan over the already written inputs."""
        s = STAGE_BY_NAME[stage]
        inputs = {dep: self.tables[dep] if dep in self.tables else self.read(dep) for dep in s.needs}
        return s.build(self.landing, inputs)

    def _reattach(self, s: Stage) -> DataFrame:
        """Read the current table, pointing the catalog at it if it names another one or none."""
        name, path, note = self.lake.table(s.name), self.location(s.name), " ".join(self._current(s.name))
        known = self.spark.catalog.tableExists(name) and self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
            F.col("col_name") == "Comment").first()
        if not known or known["data_type"] != note:
            schema = PARTITIONED_SCHEMAS.get(s.name) or self.spark.read.parquet(path).schema
            register_table(self.spark, self.lake, s.name, path, schema, list(s.partition_by) or None, comment=note)
        return self.spark.table(name)

    def run_stage(self, stage: str) -> DataFrame:
        """Write a new version of the stage's table, then make it the current one.

        The version before stays readable, also after that, until its folder's turn comes again.
        """
        return self.replace(stage, self.plan(stage))

    def replace(self, stage: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the new version of the stage's table."""
        s, version = STAGE_BY_NAME[stage], self.next_version(stage)
        note = f"{version} {self.run_id}"
        out = sink_catalog_table(self.spark, rows, self.lake, s.zone, s.name,
                                 list(s.partition_by) or None, version, comment=note)
        storage.write_note(self.spark, self._note(s.name), note)
        self.tables[s.name] = out
        return out

    def overwrite_versions(self, stage: str) -> None:
        """Write the stage's current rows over every other version, so that rows removed from it leave the storage."""
        for _ in range(self.versions - 1):
            self.replace(stage, self.tables[stage])

    def run(self, targets: Iterable[str] | None = None, resume: bool = False,
            stop_after: str | None = None, rebuild: Iterable[str] = ()) -> dict[str, DataFrame]:
        """Build the targets (all six by default) and what they need.

        With ``resume`` stages this run already completed are kept, except
        those named in ``rebuild``, which are always rewritten.  With
        ``stop_after`` the run ends after that stage, as a stopped run would.
        """
        forced = set(rebuild)
        for s in stages_for(targets or [st.name for st in STAGES]):
            if resume and s.name not in forced and self.completed(s.name):
                self.tables[s.name] = self._reattach(s)
            else:
                self.run_stage(s.name)
            if stop_after == s.name:
                break
        return self.tables

    def ensure(self, targets: Iterable[str], rebuild: Iterable[str] = ()) -> dict[str, DataFrame]:
        """The targets' tables, building only stages not yet committed for this run id, and those in ``rebuild``."""
        with _lake_lock(self.lake.root):
            self.run(targets, resume=True, rebuild=rebuild)
        return self.tables

    def counts(self) -> DataFrame:
        """(zone, table_name, n_rows) of every table of this run, read back."""
        parts = [
            self.spark.table(self.lake.table(s.name)).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(s.zone).alias("zone"), F.lit(s.name).alias("table_name"), "n_rows")
            for s in STAGES if s.name in self.tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
