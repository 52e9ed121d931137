"""Versioned Parquet tables under one root, published together at one instant.

Layout under ``root``::

    runs/<run_id>/<table>/        Parquet files written by one run
    _published/<seq>.json         manifest: table -> folder, one per publish

A run writes each table to its own new folder; nothing a reader sees changes
while it does.  ``publish`` then creates the next numbered manifest, which
names a folder for every table (new ones from the run, older ones carried
over).  Readers open the highest-numbered manifest, so all tables switch from
old to new contents at once, and a run that stops part way leaves the last
published contents untouched.  A manifest is created only if its number is free,
so two writers cannot both publish the same one, also where a rename would
replace its target.  A manifest cut short by a failure counts as not written.

``expire`` deletes releases that are no longer to be kept, and stopped runs.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MANIFESTS = "_published"


class PublishConflict(RuntimeError):
    """Another writer published the same manifest number first."""


class Warehouse:
    """A root folder of versioned tables with an atomic multi-table publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, str] = {}
        #: Folders of runs and numbers of manifests that this object made.
        self._runs: set[str] = set()
        self._releases: set[int] = set()

    # -- file system -----------------------------------------------------
    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def _list_manifests(self) -> list[int]:
        fs, jvm = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{_MANIFESTS}")
        if not fs.exists(folder):
            return []
        seqs = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                seqs.append(int(name[:-5]))
        return sorted(seqs)

    def _read_text(self, path: str) -> str:
        fs, jvm = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(path))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _create_text(self, path: str, text: str) -> None:
        fs, jvm = self._fs()
        target = jvm.org.apache.hadoop.fs.Path(path)
        try:
            out = fs.create(target, False)
        except Py4JJavaError as error:
            if fs.exists(target):
                raise PublishConflict(f"{path} already exists") from error
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    # -- runs and tables -------------------------------------------------
    def new_run(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
        run = f"{stamp}-{uuid.uuid4().hex[:12]}"
        self._runs.add(run)
        return run

    @contextmanager
    def running(self) -> Iterator[str]:
        """A new run whose folder is removed again if the block that writes its tables fails."""
        run = self.new_run()
        try:
            yield run
        except BaseException:
            fs, jvm = self._fs()
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/runs/{run}"), True)
            raise

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def write(
        self, run_id: str, table: str, df: DataFrame, sort_by=(), range_by=(), distribute_by=()
    ) -> str:
        """Write ``df`` as ``table`` of ``run_id``; returns the folder.  Not yet visible.

        ``range_by`` range-partitions the rows (files cover narrow key ranges);
        ``distribute_by`` keeps rows of one key together, with adaptive
        execution splitting a key too large for one task; ``sort_by`` orders
        each file.
        """
        path = self.run_path(run_id, table)
        out = df
        if range_by:
            out = out.repartitionByRange(*range_by)
        elif distribute_by:
            out = out.hint("rebalance", *distribute_by)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").parquet(path)
        self._schemas[path] = df.schema.json()
        return path

    def _read_path(self, path: str | list[str], schema_json: str | None = None) -> DataFrame:
        paths = [path] if isinstance(path, str) else path
        schema_json = schema_json or self._schemas.get(paths[0])
        reader = self.spark.read
        if schema_json:
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.parquet(*paths)

    def write_spec(self, run_id: str, spec, df: DataFrame) -> str:
        """Write ``df`` as the table of ``spec`` with the layout the spec declares."""
        return self.write(run_id, spec.name, df, spec.sort_by, spec.range_by, spec.distribute_by)

    def read_run(self, run_id: str, table: str) -> DataFrame:
        return self._read_path(self.run_path(run_id, table))

    # -- publishing --------------------------------------------------------
    def _manifest(self) -> dict:
        seqs = self._list_manifests()
        return self._manifest_at(seqs[-1] if seqs else 0)

    def _manifest_at(self, seq: int) -> dict:
        """The manifest ``seq``, or the one before if it was never finished."""
        while seq:
            try:
                return json.loads(self._read_text(f"{self.root}/{_MANIFESTS}/{seq:012d}.json"))
            except json.JSONDecodeError:
                seq = max((s for s in self._list_manifests() if s < seq), default=0)
        return {"tables": {}, "schemas": {}}

    def published(self) -> dict[str, str | list[str]]:
        """Table -> folder, or folders, of the newest manifest (empty before the first publish)."""
        return dict(self._manifest()["tables"])

    def notes(self) -> dict[str, str]:
        """Table -> what its published contents were made from, as far as that was noted."""
        return dict(self._manifest().get("notes", {}))

    def publish(
        self,
        tables: Mapping[str, str | list[str]],
        run_id: str | None = None,
        unchanged: Mapping[str, str | list[str]] | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> int:
        """Make ``tables`` (name -> folder or folders) current together; returns the manifest number.

        Fails if a table of ``unchanged`` has other folders by now than the ones given for it,
        since the new rows were made to fit those.  ``notes`` says what tables were made from; a
        table published without one loses its own.
        """
        while True:
            # Contents and number come from one reading: if another writer publishes in
            # between, the number is taken, and its tables are read before the next try.
            seqs = self._list_manifests()
            last = seqs[-1] if seqs else 0
            current = self._manifest_at(last)["tables"]
            for name, folders in (unchanged or {}).items():
                if current.get(name, []) != folders:
                    raise PublishConflict(f"{name} has changed")
            try:
                return self._publish_after(last, tables, run_id, notes or {})
            except PublishConflict:
                if self._list_manifests() == seqs:
                    raise

    def publish_added(self, table: str, path: str, known: list[str], run_id: str | None = None) -> int:
        """Add folder ``path`` to ``table``, whose folders are ``known``; the manifest number."""
        return self.publish({table: [*known, path]}, run_id, unchanged={table: known})

    def _publish_after(
        self, last: int, tables: Mapping[str, str | list[str]], run_id: str | None, notes: Mapping[str, str]
    ) -> int:
        manifest = self._manifest_at(last)
        current, schemas = dict(manifest["tables"]), dict(manifest.get("schemas", {}))
        current.update(tables)
        for name, path in tables.items():
            newest = path if isinstance(path, str) else next(reversed(path), None)
            if newest in self._schemas:
                schemas[name] = self._schemas[newest]
            else:
                schemas.pop(name, None)
        kept = {name: note for name, note in manifest.get("notes", {}).items() if name not in tables}
        seq = last + 1
        body = {"seq": seq, "run_id": run_id, "tables": current, "schemas": schemas, "notes": {**kept, **notes}}
        body = json.dumps(body, sort_keys=True)
        self._create_text(f"{self.root}/{_MANIFESTS}/{seq:012d}.json", body)
        self._releases.add(seq)
        return seq

    def read(self, table: str, release: int | None = None) -> DataFrame:
        """The published contents of ``table``, as of manifest number ``release`` or now."""
        if release is not None and release not in self._list_manifests():
            raise KeyError(f"release {release} does not exist under {self.root}")
        manifest = self._manifest() if release is None else self._manifest_at(release)
        if table not in manifest["tables"]:
            raise KeyError(f"{table} has not been published under {self.root}")
        return self._read_path(manifest["tables"][table], manifest.get("schemas", {}).get(table))

    # -- expiry ------------------------------------------------------------
    def expire(self, keep: int = 2) -> list[str]:
        """Delete what only releases before the latest ``keep`` name, and runs that published nothing.

        To be called while none of this object's runs is being written.  Only manifests and folders that
        this object made are deleted; returned are all folders under the root that no kept release
        names any more, so that those of other processes can be given to a storage rule.
        Readers of a kept release aren't affected.
        """
        if keep < 1:
            raise ValueError("at least one release must be kept")
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path
        seqs = self._list_manifests()
        named = set()
        for seq in seqs[-keep:]:
            for folders in self._manifest_at(seq)["tables"].values():
                named.update([folders] if isinstance(folders, str) else folders)
        # Manifests first: a release is gone before its files are.
        for seq in seqs[:-keep]:
            if seq in self._releases:
                fs.delete(path(f"{self.root}/{_MANIFESTS}/{seq:012d}.json"), False)
        unnamed = []
        runs = path(f"{self.root}/runs")
        for run in fs.listStatus(runs) if fs.exists(runs) else []:
            run_id = run.getPath().getName()
            tables = [f"{self.root}/runs/{run_id}/{t.getPath().getName()}" for t in fs.listStatus(run.getPath())]
            gone = [table for table in tables if table not in named]
            unnamed += gone
            if run_id in self._runs:
                for table in gone:
                    fs.delete(path(table), True)
                if len(gone) == len(tables):
                    fs.delete(run.getPath(), True)
        return unnamed
