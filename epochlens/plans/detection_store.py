"""Stored detections that follow a recording folder as its files change.

Each refresh compares the folder with what the store last saw, scores only new
and replaced recordings and notes the removed ones. Layout under ``root``:

* ``detections/run_id=<id>/`` and ``regions/run_id=<id>/``: rows of the
  recordings that a run scored;
* ``changes/run_id=<id>/``: the files that the run took in or found removed;
* ``runs/``: one small file for each finished run, written last.

Readers take each recording from the newest finished run that changed it. The
one file in ``runs`` thus switches them from the old rows to the new ones. A
run that stops before it has no effect, and the next one starts over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlens import config
from epochlens.config import DetectorParams
from epochlens.operators.recordings import RecordingSet
from epochlens.plans import store
from epochlens.session import exists
from epochlens.sources.listing import recording_discovery
from epochlens.sources.tables import RecordingInputs

CHANGES = "recording string, size_bytes bigint, modified_ts timestamp_ntz, removed boolean"
RUNS = "number bigint, run_id string"


class DetectionStore:
    def __init__(self, spark: SparkSession, root: str, params: DetectorParams = DetectorParams()) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.params = params

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def files(self) -> DataFrame:
        """recording, run_id, size_bytes, modified_ts of each file as the store last saw it."""
        changes = self._read("changes", f"{CHANGES}, run_id string").join(self._read("runs", RUNS), "run_id")
        newest = F.max_by(F.struct("run_id", "size_bytes", "modified_ts", "removed"), "number").alias("f")
        return changes.groupBy("recording").agg(newest).where("not f.removed").select("recording", "f.run_id", "f.size_bytes", "f.modified_ts")

    def _changes(self, listed: DataFrame) -> DataFrame:
        known = self.files().drop("run_id")
        changed = listed.join(known, ["recording", "size_bytes", "modified_ts"], "left_anti").withColumn("removed", F.lit(False))
        removed = known.join(listed, "recording", "left_anti").withColumn("removed", F.lit(True))
        return changed.unionByName(removed)

    def refresh(self, inputs: RecordingInputs, folder: str = config.DEFAULT_RECORDING_FOLDER, **options) -> int:
        """Bring the store in step with the folder; returns how many recordings were scored.

        ``options`` go to ``RecordingSet``. The word list must stay the same.
        """
        run_id = uuid.uuid4().hex
        times = inputs.file_listing.select("path", "modified_ts")
        listed = recording_discovery(inputs.file_listing, folder).join(times, "path").select("recording", "size_bytes", "modified_ts")
        path = f"{self.root}/changes/run_id={run_id}"
        self._changes(listed).write.parquet(path)
        changes = self.spark.read.schema(CHANGES).parquet(path)
        counts = {r["removed"]: r["count"] for r in changes.groupBy("removed").count().collect()}
        if not counts:
            return 0
        if counts.get(False):
            rs = RecordingSet.from_inputs(inputs, folder=folder, include=changes.where("not removed"), **options)
            staged = f"{self.root}/staged/{run_id}"
            store.ingest(rs, staged)
            store.detect_stored(self.spark, staged, self.root, self.params, part=f"run_id={run_id}")
        self._finish(run_id)
        return counts.get(False, 0)

    def _finish(self, run_id: str) -> None:
        last = self._read("runs", RUNS).agg(F.max("number")).first()[0] or 0
        self.spark.createDataFrame([(last + 1, run_id)], RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def _current(self, name: str, schema: str) -> DataFrame:
        rows = self._read(name, f"{schema}, run_id string")
        return rows.join(self.files().select("recording", "run_id"), ["recording", "run_id"], "left_semi")

    def detections(self) -> DataFrame:
        """Every window of both detectors for the folder as last refreshed."""
        return self._current("detections", store.DETECTION_SCHEMA).select(*store.DETECTION_COLUMNS)

    def regions(self) -> DataFrame:
        """The flagged regions of the same detections."""
        return self._current("regions", store.REGION_SCHEMA).select(*store.REGION_COLUMNS)
