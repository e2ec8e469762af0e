"""A folder of Parquet tables with all-or-nothing appends.

Each table is a folder; every append writes one new batch folder inside it.
Spark marks a batch complete with ``_SUCCESS`` when its write job commits, and
readers only see complete batches, so a write that stopped half-way is never
visible.  A batch carries a caller-chosen id: appending an id that already has
a complete batch does nothing, which lets a stopped refresh resume without
writing a table twice.  Files are never deleted or overwritten; an incomplete
batch folder is simply ignored and a new attempt gets its own folder.

A table can also be replaced as a whole.  Its new rows and later appends go to
a new generation, a subfolder that readers turn to once the rows are complete.

A table may be kept in parts, such as years, each with batches and generations
of its own.  A part can be read alone, and replaced while the others' files
stay as they are.

Deleting rows writes their keys and nothing else.  Readers leave out the rows
with such a key that were stored before; the next replacement of the table
drops them for good.

What all tables hold at one moment can be published as a version.  Those who
read the published version see every table as it was then, whatever is written
meanwhile.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from spokehouse.specs import TableSpec

_GENERATION = re.compile(r"^g-\d{9}$")
_REPLACED = "replaced"
#: Holds the keys of one deletion, and the batches appended after it.
_DELETION = re.compile(r"^d-\d{9}$")
_DELETED = "deleted"
_VERSIONS = "published_versions"
_PART = "part="
_BATCH = re.compile(r"^b-(?P<batch>[A-Za-z0-9_.=-]+?)--(?P<attempt>[0-9a-f]{12})$")


def batch_mark(folder: str) -> str:
    """What tells one written batch from all others."""
    return folder.rsplit("--", 1)[1]


#: A batch's folder, and those of the keys deleted from it.
Place = tuple[str, tuple[str, ...]]


def _numbered(letter: str, folders: Iterable[str]) -> str:
    """The name that follows those of ``folders``, which have one letter and a number."""
    return f"{letter}-{max((int(f[2:]) for f in folders), default=0) + 1:09d}"


def _in_part(name: str, part: object) -> str:
    return name if part is None else f"{name}/{_PART}{part}"


class TableStore:
    """Tables under ``root``, read and appended by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.live = self  # where summaries are kept
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ listing
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _current(self, name: str) -> str:
        """The folder of the table's latest complete generation."""
        path = self.table_path(name)
        for folder in reversed(self._list(path)):
            if _GENERATION.match(folder) and _REPLACED in self._batches(f"{path}/{folder}"):
                return f"{path}/{folder}"
        return path

    def parts(self, name: str) -> list[str]:
        """The parts that a table is kept in, if any."""
        return [f.removeprefix(_PART) for f in self._list(self.table_path(name)) if f.startswith(_PART)]

    def committed_batches(self, name: str, part: object = None) -> dict[str, str]:
        """Complete batches of a table, or of one part: batch id -> folder (first complete attempt)."""
        return {batch: folder for batch, (folder, _) in self._places(name, part).items()}

    def _places(self, name: str, part: object = None) -> dict[str, Place]:
        if part is not None:
            return self._places_in(self._current(_in_part(name, part)))
        out = self._places_in(self._current(name))
        for part in self.parts(name):
            for batch, place in self._places(name, part).items():
                # Replaced parts all hold a batch of this name.
                out[f"{batch}.{part}" if batch == _REPLACED else batch] = place
        return out

    def _deletions(self, path: str) -> list[str]:
        """The folders of complete deletions in a generation, oldest first."""
        return [f"{path}/{f}" for f in self._list(path) if _DELETION.match(f) and _DELETED in self._batches(f"{path}/{f}")]

    def _places_in(self, path: str) -> dict[str, Place]:
        levels = [self._batches(folder) for folder in (path, *self._deletions(path))]
        keys = [level.pop(_DELETED) for level in levels[1:]]
        out: dict[str, Place] = {}
        for i, level in enumerate(levels):
            for batch, folder in level.items():
                out.setdefault(batch, (folder, tuple(keys[i:])))
        return out

    def _batches(self, path: str) -> dict[str, str]:
        out: dict[str, str] = {}
        for folder in self._list(path):
            m = _BATCH.match(folder)
            if not m:
                continue
            full = f"{path}/{folder}"
            if m["batch"] in out:
                continue
            if self._fs.exists(self._Path(f"{full}/_SUCCESS")):
                out[m["batch"]] = full
        return out

    def by_arrival(self, name: str) -> list[str]:
        """The folders of a table's complete batches, in the order in which they were completed."""
        done = lambda folder: self._fs.getFileStatus(self._Path(f"{folder}/_SUCCESS")).getModificationTime()
        return sorted(self.committed_batches(name).values(), key=lambda folder: (done(folder), folder))

    def exists(self, name: str) -> bool:
        return bool(self.committed_batches(name))

    def has_batch(self, name: str, batch_id: str) -> bool:
        return batch_id in self.committed_batches(name)

    # ------------------------------------------------------------ reading
    def _rows(self, places: Iterable[Place], reader: DataFrameReader) -> DataFrame:
        """The rows of some batches, without those deleted later."""
        alike = defaultdict(list)
        for folder, deleted in places:
            alike[deleted].append(folder)
        parts = []
        for deleted, folders in alike.items():
            rows = reader.parquet(*folders)
            if deleted:
                keys = self.spark.read.parquet(*deleted)
                rows = rows.join(keys, keys.columns, "left_anti").select(*rows.columns)
            parts.append(rows)
        return reduce(DataFrame.unionByName, parts)

    def read(self, spec: TableSpec, name: str | None = None, part: object = None) -> DataFrame:
        """The table's rows, or those of one part, from all complete batches, in the declared types."""
        places = self._places(name or spec.name, part).values()
        if not places:
            return self.spark.createDataFrame([], spec.schema)
        df = self._rows(places, self.spark.read.schema(spec.schema))
        return df.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns])

    def read_batch(self, spec: TableSpec, batch_id: str) -> DataFrame:
        """The rows of one complete batch."""
        return self._rows([self._places(spec.name)[batch_id]], self.spark.read.schema(spec.schema))

    def read_any(self, name: str) -> DataFrame | None:
        """Read a table whose schema is taken from its files; None if it has no batch."""
        places = self._places(name).values()
        return self._rows(places, self.spark.read) if places else None

    def summaries(self, spec: TableSpec, summarise: Callable[[DataFrame], DataFrame], name: str,
                  part: object = None) -> DataFrame | None:
        """What ``summarise`` makes of each complete batch, or None if there is no batch.

        Table ``name`` keeps the result for every batch, so that only batches
        it doesn't know yet are read.  After a deletion, that is every batch
        stored before it.
        """
        places = {".".join(map(batch_mark, (folder, *deleted[-1:]))): (folder, deleted)
                  for folder, deleted in self._places(spec.name, part).values()}
        for mark in places.keys() - self.live.committed_batches(name).keys():
            rows = self._rows([places[mark]], self.spark.read.schema(spec.schema))
            self.live.append(summarise(rows), None, mark, name=name)
        known = self.live.committed_batches(name)
        return self.spark.read.parquet(*(known[mark] for mark in places)) if places else None

    def published(self) -> PublishedTables:
        """All tables as they were when last published; later writes don't show."""
        return PublishedTables(self)

    # ------------------------------------------------------------ writing
    def ensure(self, spec: TableSpec, name: str | None = None) -> bool:
        """Create the table, empty and typed, if it does not exist; returns True if created."""
        name = name or spec.name
        if self.exists(name):
            return False
        self.append(self.spark.createDataFrame([], spec.schema), spec, "create", name=name)
        return True

    def append(self, df: DataFrame, spec: TableSpec | None, batch_id: str, name: str | None = None,
               part: object = None) -> str | None:
        """Append ``df`` as batch ``batch_id``, which goes to one ``part`` if the table has some; return its folder.

        A batch already complete is not written again (returns None).

        With a spec, columns are selected in declared order and cast to the
        declared types (ANSI casts: a value that does not fit fails the write).
        """
        if not re.fullmatch(r"[A-Za-z0-9_.=-]+", batch_id):
            raise ValueError(f"bad batch id {batch_id!r}")
        name = name or spec.name
        if self.has_batch(name, batch_id):
            return None
        path = self._current(_in_part(name, part))
        return self._write(df, spec, [path, *self._deletions(path)][-1], batch_id)

    def replace(self, df: DataFrame, spec: TableSpec | None, part: object = None, name: str | None = None) -> str:
        """Make ``df``, which may read the table itself, the only rows of the table or part; return their folder."""
        name = name or spec.name
        if part is None and self.parts(name):
            raise ValueError(f"{name} is kept in parts; replace each of them")
        path = self.table_path(_in_part(name, part))
        generation = _numbered("g", filter(_GENERATION.match, self._list(path)))
        return self._write(df, spec, f"{path}/{generation}", _REPLACED)

    def delete(self, keys: DataFrame, spec: TableSpec, part: object = None) -> str:
        """Take the rows with these ``keys``, one column named as the table's key, out of the table or part.

        Only the keys are written; return their folder.  Rows with such a key
        that are appended later stay.
        """
        if part is None and self.parts(spec.name):
            raise ValueError(f"{spec.name} is kept in parts; delete from each of them")
        path = self._current(_in_part(spec.name, part))
        deletion = _numbered("d", filter(_DELETION.match, self._list(path)))
        return self._write(keys.select(F.col(spec.key).cast(spec.column(spec.key).dtype)), None, f"{path}/{deletion}", _DELETED)

    def publish(self) -> None:
        """Make what all tables hold now the version that ``published`` reads, all at once."""
        short = lambda folder: folder.removeprefix(f"{self.root}/")
        rows = []
        for name in self._list(self.root):
            if name != _VERSIONS:
                parts = [(part, self._places(name, part)) for part in self.parts(name)]
                for part, places in [(None, self._places_in(self._current(name))), *parts]:
                    rows += [(name, part, batch, short(folder), [*map(short, deleted)])
                             for batch, (folder, deleted) in places.items()]
        self.replace(self.spark.createDataFrame(
            rows, "name string, part string, batch string, folder string, deleted array<string>").coalesce(1), None, name=_VERSIONS)

    def _write(self, df: DataFrame, spec: TableSpec | None, path: str, batch_id: str) -> str:
        if spec is not None:
            df = df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
        folder = f"{path}/b-{batch_id}--{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(folder)
        if not self._fs.exists(self._Path(f"{folder}/_SUCCESS")):
            raise RuntimeError(f"{folder} has no _SUCCESS marker; turn mapreduce.fileoutputcommitter."
                               "marksuccessfuljobs on, or readers take the batch for unfinished")
        return folder

    def count_batch(self, folder: str) -> int:
        """Rows in one written batch (answered from Parquet footers)."""
        return self.spark.read.parquet(folder).count()


class PublishedTables(TableStore):
    """The last published version of a store's tables, to be read only."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root)
        self.live = store
        version = store.read_any(_VERSIONS)
        if version is None:
            raise ValueError(f"nothing was published in {store.root}")
        full = lambda folder: f"{self.root}/{folder}"
        self._listed: dict[tuple[str, str | None], dict[str, Place]] = defaultdict(dict)
        for r in version.collect():  # one row for each batch, as many as a listing of the folders has
            self._listed[r["name"], r["part"]][r["batch"]] = full(r["folder"]), tuple(map(full, r["deleted"]))

    def parts(self, name: str) -> list[str]:
        return sorted(part for table, part in self._listed if table == name and part is not None)

    def _places(self, name: str, part: object = None) -> dict[str, Place]:
        if part is not None:
            return self._listed.get((name, str(part)), {})
        return self._listed.get((name, None), {}) | {
            f"{batch}.{part}" if batch == _REPLACED else batch: place
            for part in self.parts(name) for batch, place in self._places(name, part).items()}

    def _write(self, df: DataFrame, spec: TableSpec | None, path: str, batch_id: str) -> str:
        raise PermissionError("a published version can't be changed; write to the store itself")


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared checkpoint folder and read it back.

    Later actions read the written files instead of recomputing the lineage,
    and every reader sees the same rows and partitions.
    """
    from spokehouse.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


#: Rows of a list that every executor may hold, at some 50 bytes each.
SHORT_LIST = 3_000_000


def stage_list(df: DataFrame, label: str) -> DataFrame:
    """Write a list of keys or positions as ``stage`` does; a short one is sent to the rows that are joined with it.

    Spark would judge it by its bytes, and shuffle all rows of a table for a list of a few hundred thousand numbers.
    """
    rows = stage(df, label)
    return F.broadcast(rows) if rows.count() <= SHORT_LIST else rows
