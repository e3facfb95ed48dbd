"""The online feature store: a snapshot that every refresh carries on.

A refresh is a version of its own.  It writes only the rows that it changes,
then one commit record; from that moment on readers see the version.  Refreshes
that are caught up in one pass share a write, but each has its record.  Rows
without a record, such as those of a refresh that died half-way, stay unseen,
and the next refresh passes over them.  From time to time the whole snapshot is
written out, bucketed by entity, so that lookups join it without moving it::

    changes/batch=<id>/refresh_date=<day>/   changed rows of one or more refreshes
    commits/<first version>.json             refresh time and batch of each version
    full/<id>/<view>/                        a whole snapshot, one table a view
    full_commits/<number>.json               which version a whole snapshot holds
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimwise import schemas
from claimwise.functions.timecols import utc_day
from claimwise.operators import feature_store as fs
from claimwise.session import materialize
from claimwise.sources.versions import _fs

ENTITY_SCHEMA = ("entity_id string, event_ts timestamp, claim_id string, claim_count bigint, amount_sum float, "
                 "amount_avg float")
CHANGE_SCHEMA = f"refreshed_at timestamp, known boolean, view string, {ENTITY_SCHEMA}, batch string, refresh_date date"


class CommitLog:
    """Numbered records, one line each, in files that are written once.

    A file bears the number of its first record.  Creating it fails if it exists, so two
    writers can't commit the same version.  Of a file cut short by a crash the whole
    lines count; the next writer passes over the rest.
    """

    def __init__(self, spark: SparkSession, path: str, fields: str):
        self.spark, self.path, self.schema = spark, path, f"version int, {fields}"

    def append(self, records: list[dict]) -> list[int]:
        """Commit the records in order; their numbers."""
        folder, root, jvm = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in folder.listStatus(root)] if folder.exists(root) else []
        taken = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")] + [r["version"] for r in self.read()]
        numbers = list(range(first := max(taken, default=0) + 1, first + len(records)))
        file = folder.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{first:08d}.json"), False)
        lines = [json.dumps({"version": n, **record}) + "\n" for n, record in zip(numbers, records)]
        file.write(bytearray("".join(lines).encode()))
        file.close()
        return numbers

    def read(self) -> list[Row]:
        """All whole records, oldest first; a year of hourly refreshes makes 8,760."""
        folder, root, _ = _fs(self.spark, self.path)
        if not folder.exists(root):
            return []
        lines = self.spark.read.schema(f"{self.schema}, cut string").option("columnNameOfCorruptRecord", "cut").json(self.path)
        return sorted(lines.where("cut IS NULL").drop("cut").collect())


class RefreshStore:
    """Versions of the online snapshot below ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._commits = CommitLog(spark, f"{self.root}/commits", "refreshed_at timestamp, batch string")
        self._fulls = CommitLog(spark, f"{self.root}/full_commits", "snapshot_version int, folder string")

    def commits(self) -> DataFrame:
        """``version, refreshed_at, batch`` of every complete version."""
        return self.spark.createDataFrame(self._commits.read(), self._commits.schema)

    def latest(self) -> Row | None:
        """The newest complete version."""
        return (self._commits.read() or [None])[-1]

    def write_changes(self, changes: DataFrame) -> str:
        """Write changed rows, which stay unseen until they are committed; their batch."""
        batch = uuid.uuid4().hex
        (changes.withColumn("refresh_date", utc_day("refreshed_at"))
         .hint("rebalance", "refresh_date").sortWithinPartitions("refresh_date", "refreshed_at")
         .write.partitionBy("refresh_date").parquet(f"{self.root}/changes/batch={batch}"))
        return batch

    def commit(self, batch: str, refreshes: list[str]) -> list[int]:
        """Make a version of each refresh time (UTC text), in order."""
        return self._commits.append([{"refreshed_at": f"{t.replace(' ', 'T')}Z", "batch": batch} for t in refreshes])

    def changes(self, after: int = 0, upto: int | None = None) -> DataFrame:
        """Changed rows of the versions past ``after`` up to ``upto``, with their ``version``."""
        commits = [c for c in self._commits.read() if c["version"] > after and (upto is None or c["version"] <= upto)]
        if not commits:
            return self.spark.createDataFrame([], CHANGE_SCHEMA).withColumn("version", F.lit(0))
        written = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.root}/changes")
        return written.join(self.spark.createDataFrame(commits, self._commits.schema), ["batch", "refreshed_at"])

    def read(self, version: int | None = None) -> DataFrame:
        """The snapshot as of a version, the newest complete one by default."""
        full = self._full(version)
        after = full["snapshot_version"] if full else 0
        rows = self.changes(after, version)
        if full:
            rows = rows.select(*schemas.FEATURE_VIEW_COLUMNS)
            for view in fs.VIEWS:
                whole = self.spark.read.schema(ENTITY_SCHEMA).parquet(f"{self.root}/full/{full['folder']}/{view}")
                rows = rows.unionByName(whole.withColumn("view", F.lit(view)))
        return fs.compact(rows)

    def _full(self, version: int | None = None) -> Row | None:
        fulls = [f for f in self._fulls.read() if version is None or f["snapshot_version"] <= version]
        return max(fulls, key=lambda f: (f["snapshot_version"], f["version"]), default=None)

    def write_full(self) -> int:
        """Write out the newest version whole, bucketed and sorted by entity."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        folder, snapshot = uuid.uuid4().hex, materialize(self.read(latest["version"]))
        columns = [c for c in schemas.FEATURE_VIEW_COLUMNS if c != "view"]
        for view in fs.VIEWS:
            table = f"snapshot_{uuid.uuid4().hex}"
            (fs.view_rows(snapshot, view).select(*columns).repartition(self.buckets, "entity_id").write.format("parquet")
             .bucketBy(self.buckets, "entity_id").sortBy("entity_id").option("path", f"{self.root}/full/{folder}/{view}")
             .saveAsTable(table))
            self.spark.sql(f"DROP TABLE {table}")  # leaves the files, which are the store's
        self._fulls.append([{"snapshot_version": latest["version"], "folder": folder}])
        return latest["version"]

    def entities(self, view: str) -> DataFrame:
        """One view of the newest complete version.

        When that version has been written whole, the result is bucketed by
        ``entity_id``: a join on it moves only the other side.
        """
        latest, full = self.latest(), self._full()
        if latest is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        if full is None or full["snapshot_version"] < latest["version"]:
            return fs.view_rows(self.read(latest["version"]), view)
        table = f"snapshot_{uuid.uuid4().hex}"
        path = f"{self.root}/full/{full['folder']}/{view}"
        self.spark.sql(f"CREATE TABLE {table} ({ENTITY_SCHEMA}) USING parquet CLUSTERED BY (entity_id) SORTED BY (entity_id) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{path}'")
        rows = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return rows
