"""Versioned snapshots of the stored profile.

Plain Parquet has no ``MERGE INTO``, so nothing is ever changed in place.  A
table is a folder::

    <root>/data/<version>-<attempt>/   Parquet files
    <root>/_log/<version>.json         the commit record of that version

Writing data and committing are separate steps.  The data goes to a fresh
attempt folder; the commit record, created exclusively, names the folders that
make up the version and the time range it covers.  A refresh writes the whole
profile anew; a stream or a load appends, so its version has the folders of the
one before and one more.  A run stopped before its commit leaves an unreferenced
attempt folder that readers ignore; rerunning writes a new attempt and commits
it, so the result is the same.  A batch is refused when it starts before the
covered end of the latest snapshot, so activity cannot be counted twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ridepulse import schemas
from ridepulse.functions.time import Span, utc
from ridepulse.operators.merge import latest_profile
from ridepulse.sources import fs
from ridepulse.sources.tables import validate_schema


class BatchGap(ValueError):
    """The batch leaves out activity after the end of what the stored snapshot covers."""


class BatchOverlap(ValueError):
    """The batch starts before the end of what the stored snapshot covers."""


@dataclass(frozen=True)
class Commit:
    version: int
    #: Folders whose rows together are this version.
    parts: tuple[str, ...]
    covered_start: datetime | None
    covered_end: datetime | None
    kind: str
    written_at: datetime
    #: Whether the covered end itself is covered; None where either may follow.
    end_inclusive: bool | None = None
    #: Whether no key can have more than one row.
    one_row_per_key: bool = False
    #: How far each recurring writer has come, by its name; handed on from version to version.
    progress: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def from_json(cls, d: dict) -> "Commit":
        def t(v):
            return None if v is None else utc(v)

        return cls(
            version=int(d["version"]),
            parts=tuple(d["parts"]),
            covered_start=t(d.get("covered_start")),
            covered_end=t(d.get("covered_end")),
            kind=d["kind"],
            written_at=utc(d["written_at"]),
            end_inclusive=d.get("end_inclusive"),
            one_row_per_key=d.get("one_row_per_key", False),
            progress=d.get("progress", {}),
        )


def _iso(v: datetime | None) -> str | None:
    return None if v is None else utc(v).isoformat()


class VersionedTable:
    """A folder of versions of one table with a commit log.

    ``fmt`` is ``"parquet"`` or ``"csv"``; CSV versions are written with a
    header line and read back under the declared schema.
    """

    def __init__(self, spark: SparkSession, root: str, schema, fmt: str = "parquet", csv_options: dict | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.csv_options = dict(csv_options or {})
        self._made: set[str] = set()

    @property
    def log_dir(self) -> str:
        return f"{self.root}/_log"

    def commits(self) -> list[Commit]:
        names = [n for n in fs.list_names(self.spark, self.log_dir) if n.endswith(".json")]
        return [Commit.from_json(fs.read_json(self.spark, f"{self.log_dir}/{n}")) for n in names]

    def latest(self) -> Commit | None:
        """The newest commit; record names are zero-padded versions, so only one is read."""
        names = [n for n in fs.list_names(self.spark, self.log_dir) if n.endswith(".json")]
        if not names:
            return None
        return Commit.from_json(fs.read_json(self.spark, f"{self.log_dir}/{max(names)}"))

    def commit(self, version: int) -> Commit:
        return Commit.from_json(fs.read_json(self.spark, f"{self.log_dir}/{version:06d}.json"))

    def read(self, commit: Commit | None = None) -> DataFrame:
        """The rows of a version (the latest by default)."""
        commit = commit or self.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing committed in {self.root}")
        paths = [f"{self.root}/{part}" for part in commit.parts]
        if self.fmt == "csv":
            return self.spark.read.schema(self.schema).options(**self.csv_options).csv(paths)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write_data(self, df: DataFrame, path: str) -> None:
        if self.fmt == "csv":
            df.write.mode("errorifexists").options(**self.csv_options).csv(path)
        else:
            df.write.mode("errorifexists").parquet(path)

    def write(
        self,
        df: DataFrame,
        covered_start: datetime | None = None,
        covered_end: datetime | None = None,
        kind: str = "write",
        expect_version: int | None = None,
        end_inclusive: bool | None = None,
        one_row_per_key: bool = False,
        progress: dict[str, dict] | None = None,
        append: bool = False,
    ) -> Commit:
        """Write ``df`` as the next version, or with ``append`` add it to the latest one, and commit.

        ``expect_version`` is the version the new one follows; the commit fails
        when another run has committed in between.  ``progress`` adds to what the
        latest version records of its writers; an empty one clears that.
        """
        df = validate_schema(df, self.schema, "versioned table")
        latest = self.latest()
        current = latest.version if latest else 0
        if expect_version is not None and current != expect_version:
            raise fs.AlreadyExists(f"table moved from version {expect_version} to {current}")
        version = current + 1
        data = f"data/{version:06d}-{uuid.uuid4().hex}"
        self._write_data(df, f"{self.root}/{data}")
        known = latest.progress if latest and progress != {} else {}
        record = {
            "version": version,
            "parts": [*(latest.parts if latest and append else ()), data],
            "covered_start": _iso(covered_start),
            "covered_end": _iso(covered_end),
            "kind": kind,
            "end_inclusive": end_inclusive,
            "one_row_per_key": one_row_per_key,
            "progress": {**known, **(progress or {})},
            "written_at": datetime.now(timezone.utc).isoformat(),
        }
        log = f"{version:06d}.json"
        fs.create_exclusive(self.spark, f"{self.log_dir}/{log}", record)
        self._made |= {data, log}
        return Commit.from_json(record)

    def expire(self, keep: int) -> list[int]:
        """Delete all but the newest ``keep`` versions and return the numbers of those deleted.

        Only versions that this object wrote are deleted, and only data that no
        version kept still needs; one that a writer started from stays as well.  The record goes first, so a stop halfway leaves
        no version that can't be read.
        """
        if keep < 1:
            raise ValueError("the newest version always stays")
        commits = self.commits()
        bases = {writer.get("base") for writer in commits[-1].progress.values()} if commits else set()
        old = [c for c in commits[:-keep] if f"{c.version:06d}.json" in self._made and c.version not in bases]
        gone = {commit.version for commit in old}
        needed = {part for commit in commits if commit.version not in gone for part in commit.parts}
        for commit in old:
            fs.remove(self.spark, f"{self.log_dir}/{commit.version:06d}.json")
            for part in set(commit.parts) & self._made - needed:
                fs.remove(self.spark, f"{self.root}/{part}")
                self._made.remove(part)
        return sorted(gone)


class ProfileStore(VersionedTable):
    """Snapshots of the stored profile; batches must start where the latest ends.

    A version can have several rows of one rider, of which the newest counts:
    :meth:`current` is what refresh, scoring and other readers take.
    """

    def __init__(self, spark: SparkSession, root: str, schema=schemas.STORED_PROFILE) -> None:
        super().__init__(spark, root, schema, "parquet")

    def current(self, commit: Commit | None = None) -> DataFrame:
        """The current row of each rider in a version (the latest by default)."""
        commit = commit or self.latest()
        rows = self.read(commit)
        return rows if commit.one_row_per_key else latest_profile(rows)

    def check_batch(self, span: Span, allow_gap: bool = False) -> Commit:
        """The latest commit, after checking that ``span`` continues exactly from its covered end.

        Activity between the two would be lost for good, so a gap needs ``allow_gap``.
        """
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no snapshot committed in {self.root}")
        if latest.covered_end is not None:
            if span.start is None or span.start < latest.covered_end:
                raise BatchOverlap(
                    f"batch {span.describe()} starts before the snapshot's covered end {latest.covered_end.isoformat()}"
                )
            meets = span.start == latest.covered_end
            if meets and latest.end_inclusive and span.start_inclusive:
                raise BatchOverlap(f"batch {span.describe()} starts with an instant that the snapshot covers")
            open_edge = meets and latest.end_inclusive is False and not span.start_inclusive
            if (open_edge or not meets) and not allow_gap:
                raise BatchGap(f"batch {span.describe()} leaves a gap after {latest.covered_end.isoformat()}")
        return latest


def write_batch_table(spark: SparkSession, df: DataFrame, folder: str, span: Span, as_of: datetime) -> DataFrame:
    """Write a batch profile with its bounds recorded beside it, and read it back.

    The bounds go to ``_batch.json`` in a new folder below ``folder``, so a run that
    stopped can be repeated with the same one.  The returned DataFrame reads the
    written files, so later steps do not recompute the batch.
    """
    folder = f"{folder}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{folder}/rows")
    fs.create_exclusive(
        spark,
        f"{folder}/_batch.json",
        {
            "start": _iso(span.start),
            "end": _iso(span.end),
            "start_inclusive": span.start_inclusive,
            "end_inclusive": span.end_inclusive,
            "as_of": _iso(as_of),
        },
    )
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
