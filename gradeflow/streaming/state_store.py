"""A stored episode-state table maintained by merging batches of scored attempts.

Only an episode's first five attempts in (seq, submitted_at, attempt_id)
order can ever be kept steps, so the store holds at most five candidate
attempts per episode.  Applying a batch:

1. unions the batch's scored attempts with the stored candidates of the
   episodes it touches, drops repeated attempt ids, and keeps the first five
   per episode (a window-limit plan, so a hot episode is cut map-side);
2. recomputes those episodes' state from their candidates;
3. writes both as version ``v``, which holds the touched episodes alone, so a
   merge writes no more than its batch asks for.

Many batches, such as the days of a log, are merged in one job (``apply_all``).

An episode's newest row is its state.  Every ``SNAPSHOT_EVERY``-th version holds
all episodes, which bounds how many versions a reader opens.

Version ``v`` is derived only from versions below ``v`` and the
batch, so applying the same batch again (a retry after a failure, or a
replayed micro-batch) rewrites the same version with the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators import episodes as ep
from gradeflow.operators.ordering import top_per_group

SCHEMAS = {
    "candidates": "attempt_id bigint, episode_id bigint, seq int, submitted_at timestamp, query string, "
                  "exact_match double, reward double",
    "state": "episode_id bigint, task_name string, difficulty string, step_number int, max_steps int, "
             "done boolean, best_reward double, current_query string",
}
CANDIDATE_COLUMNS, STATE_COLUMNS = ([c.split()[0] for c in ddl.split(", ")] for ddl in SCHEMAS.values())
SNAPSHOT_EVERY = 30


class EpisodeStateStore:
    """Versioned candidates and state under ``path``; ``resolved`` maps episodes to tasks."""

    def __init__(self, spark: SparkSession, path: str, resolved: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.resolved = resolved.select("episode_id", "task_name", "difficulty")

    def _folder(self, name: str) -> tuple:
        """A Hadoop path below the store and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hadoop_path, fs = self._folder("candidates")
        if not fs.exists(hadoop_path):
            return []
        found = []
        for status in fs.listStatus(hadoop_path):
            m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if m and fs.exists(done):
                found.append(int(m.group(1)))
        return sorted(found)

    def _needed(self, below: int | None = None) -> list[int]:
        """Versions (below a given one) that together hold every episode's newest row."""
        found = [v for v in self._versions() if below is None or v < below]
        start = max((v for v in found if v % SNAPSHOT_EVERY == 0), default=0)
        return [v for v in found if v >= start]

    def _read(self, kind: str, versions: list[int]) -> DataFrame:
        """Rows of some versions, with their version as ``v``."""
        base = f"{self.path}/{kind}"
        return (self.spark.read.schema(f"{SCHEMAS[kind]}, v int").option("basePath", base)
                .parquet(*[f"{base}/v={v}" for v in versions]))

    def latest(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def state(self) -> DataFrame:
        """The current state table (empty before the first batch)."""
        versions = self._needed()
        if not versions:
            return self.spark.createDataFrame([], SCHEMAS["state"])
        newest = F.max_by(F.struct(*STATE_COLUMNS), "v").alias("newest")
        return self._read("state", versions).groupBy("episode_id").agg(newest).select("newest.*")

    def apply(self, scored: DataFrame, version: int) -> None:
        """Merge one batch of scored attempts (one row per attempt) as ``version``."""
        batch = scored.select(F.lit(version).alias("v"), *CANDIDATE_COLUMNS).persist()
        self.apply_all(batch, [version])
        batch.unpersist()

    def apply_all(self, scored: DataFrame, versions: list[int]) -> None:
        """Merge several batches in the order of their ``versions``; the column ``v`` names a row's batch.

        What an episode holds after one batch depends on its own attempts up to
        that batch alone, so all versions are worked out side by side.  Each gets
        the rows that merging the batches one after another would give it.
        """
        order = ["seq", "submitted_at", "attempt_id"]
        batches = scored.select("v", *CANDIDATE_COLUMNS)
        full = [v for v in versions if v % SNAPSHOT_EVERY == 0]
        arrived = batches
        if earlier := self._needed(below=min(versions)):
            stored = self._read("candidates", earlier).withColumn("v", F.lit(-1))
            if not full:
                stored = stored.join(batches.select("episode_id").distinct(), "episode_id", "left_semi")
            # An attempt that is stored already counts from then on.
            arrived = top_per_group(batches.unionByName(stored), ["attempt_id"], ["v"], 1, name="_r").drop("_r")
        arrived = top_per_group(arrived, ["episode_id", "v"], order, ep.MAX_STEPS, name="_r").drop("_r")
        merged = batches.select("episode_id", F.col("v").alias("_at"))
        if full:
            seen = arrived.groupBy("episode_id").agg(F.min("v").alias("_since"))
            merged = merged.union(seen.select("episode_id", F.explode(F.filter(F.lit(full), lambda v: v >= F.col("_since")))))
        first = top_per_group(arrived.join(merged.distinct(), "episode_id").where("v <= _at"),
                              ["episode_id", "_at"], order, ep.MAX_STEPS, name="_r")
        self._write("candidates", first.select(*CANDIDATE_COLUMNS, F.col("_at").alias("v")), versions)
        first = self._read("candidates", versions)
        key = ("episode_id", "v")
        touched = self.resolved.join(first.select(*key).distinct(), "episode_id")
        state = ep.episode_state(touched, ep.trim_episodes(first, by=key), by=key)
        self._write("state", state.select(*STATE_COLUMNS, "v"), versions)
        # A version counts once its marker stands, so the markers come last and in order.
        for v in sorted(versions):
            path, fs = self._folder(f"candidates/v={v}/_SUCCESS")
            fs.create(path).close()

    def _write(self, kind: str, rows: DataFrame, versions: list[int]) -> None:
        """Replace the folders of the versions in ``rows``; a large version is split over several tasks."""
        (rows.hint("rebalance", F.col("v")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("v").parquet(f"{self.path}/{kind}"))
        for v in versions:  # One without rows has a folder as well.
            path, fs = self._folder(f"{kind}/v={v}")
            fs.mkdirs(path)
