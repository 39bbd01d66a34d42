"""Stored layer tables: external Parquet tables, registration in the catalog, views and DDL.

A full write goes to a new folder of its table, and the catalog entry is then pointed at it, so
readers see either the old or the new rows.  Added rows go to one more folder beside those
that the table has.  A folder belongs to the table once Spark has finished writing it, which its
``_SUCCESS`` file shows; what a failed attempt left behind is never read.  Folder names say up to
which delivery the table is loaded, so a new session or a restarted job goes on from there.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableState:
    """A stored table: its registered folder, the data folders in it, its last delivery."""
    location: str
    paths: tuple[str, ...]
    last_delivery: dt.date | None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name storage every executor sees.
    Only a local-mode session without one gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        d = tempfile.mkdtemp(prefix="jobmart-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def stored_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back, cutting its lineage."""
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Business and usage databases whose tables live under ``root``.

    ``suffix`` is appended to the database names so that several warehouses can
    share one session's catalog.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.databases = {"bv": f"bv{suffix}", "uv": f"uv{suffix}", "ref": f"ref{suffix}"}
        self._newest = 0
        self._schemas: dict[str, T.StructType] = {}
        self._databases_ready = False
        self._lock = threading.RLock()

    # ----------------------------------------------------------- naming

    def name(self, layer: str, table: str) -> str:
        return f"{self.databases[layer]}.{table}"

    def create_databases(self) -> None:
        if self._databases_ready:
            return
        for layer, db in self.databases.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")
        self._databases_ready = True

    # ---------------------------------------------------------- publish

    def _folder(self, name: str = "load", last_delivery: dt.date | str | None = None) -> str:
        """A new folder name that sorts after all earlier ones."""
        with self._lock:
            now = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
            self._newest = max(now, self._newest + 1)
            return f"{self._newest:020d}_{uuid.uuid4().hex[:8]}_{last_delivery or ''}_{name}"

    def publish(self, layer: str, table: str, df: DataFrame,
                last_delivery: dt.date | str | None = None, replace_schema: bool = False,
                name: str = "load") -> str:
        """Write ``df`` as the table's whole contents and switch the table to them.

        ``name`` tags the write (a stream batch, say) so a retry can see it is done.
        """
        if not replace_schema:
            df = self._as_stored(layer, table, df)
        location = f"{self.root}/{layer}/{table}/{self._folder()}"
        path = self._write(df, location, name, last_delivery)
        self.register(layer, table, df.schema, location, replace_schema)
        return path

    def append(self, layer: str, table: str, df: DataFrame,
               last_delivery: dt.date | str | None = None, name: str = "load",
               max_folders: int = 32) -> str:
        """Add ``df``'s rows to the table as one more folder; only the new rows are written.

        A table of ``max_folders`` folders is written anew as a whole instead.
        """
        cur = self.stored(layer, table)
        if cur is None:
            return self.publish(layer, table, df, last_delivery, name=name)
        df = self._as_stored(layer, table, df)
        if len(cur.paths) >= max_folders:
            return self.publish(layer, table, self.read(layer, table, cur).unionByName(df), last_delivery, name=name)
        path = self._write(df, cur.location, name, last_delivery)
        # A new session's catalog may not know the table yet.
        self.register(layer, table, df.schema, cur.location)
        return path

    def _write(self, df: DataFrame, location: str, name: str, last_delivery: dt.date | str | None) -> str:
        path = f"{location}/{self._folder(name, last_delivery)}"
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
        self._schemas.setdefault(location, df.schema)
        return path

    def _as_stored(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the types the table already has, so that a widened column stays wide."""
        stored = self.read(layer, table)
        if stored is None:
            return df
        kinds = {f.name: f.dataType for f in stored.schema.fields}
        return df.select(*[F.col(f.name).cast(kinds[f.name]).alias(f.name)
                           if kinds.get(f.name, f.dataType) != f.dataType else F.col(f.name)
                           for f in df.schema.fields])

    def register(self, layer: str, table: str, schema: T.StructType, location: str,
                 replace_schema: bool = False) -> None:
        """Point the catalog table at ``location``, creating it (and its database) if absent.

        The table reads its folder recursively, base and appended folders alike.
        """
        self.create_databases()
        name = self.name(layer, table)
        if self.spark.catalog.tableExists(name) and not replace_schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING parquet "
                           f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")
        self.spark.catalog.refreshTable(name)

    # ------------------------------------------------------------- read

    def _listed(self, folder: str) -> list[str]:
        """Names of what lies in ``folder``, sorted; none if there is no such folder."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        store = path.getFileSystem(context._jsc.hadoopConfiguration())
        return sorted(f.getPath().getName() for f in store.listStatus(path)) if store.exists(path) else []

    def _written(self, location: str) -> list[str]:
        """The data folders in ``location`` that Spark finished writing, oldest first."""
        return [name for name in self._listed(location) if "_SUCCESS" in self._listed(f"{location}/{name}")]

    def stored(self, layer: str, table: str) -> TableState | None:
        """The table's current folders, or None if it was never written."""
        folder = f"{self.root}/{layer}/{table}"
        for version in reversed(self._listed(folder)):
            found = self._written(f"{folder}/{version}")
            if found:
                day = found[-1].split("_")[2]
                return TableState(f"{folder}/{version}", tuple(f"{folder}/{version}/{name}" for name in found),
                                  dt.date.fromisoformat(day) if day else None)
        return None

    def state(self) -> dict[tuple[str, str], TableState]:
        """(layer, table) -> its current folders, for every table written so far."""
        found = {(layer, table): self.stored(layer, table)
                 for layer in self.databases for table in self._listed(f"{self.root}/{layer}")}
        return {key: state for key, state in found.items() if state is not None}

    def has_write(self, layer: str, table: str, name: str) -> bool:
        """Whether a write tagged ``name`` ever reached the table."""
        folder = f"{self.root}/{layer}/{table}"
        return any(found.split("_", 3)[3] == name for version in reversed(self._listed(folder))
                   for found in self._written(f"{folder}/{version}"))

    def read(self, layer: str, table: str, state: TableState | None = None) -> DataFrame | None:
        """Current rows of a table, or None if it was never written."""
        st = state or self.stored(layer, table)
        if st is None:
            return None
        if st.location not in self._schemas:
            self._schemas[st.location] = self.spark.read.parquet(st.paths[0]).schema
        return self.spark.read.schema(self._schemas[st.location]).parquet(*st.paths)

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    # ------------------------------------------------------------ DDL

    def create_layer_tables(self, tables: dict[str, tuple[str, T.StructType]]) -> DataFrame:
        """(Re)register typed external tables over their current storage, re-runnably.

        ``tables`` maps a table name to (layer, schema).  A table already published
        is registered over its current folder; others over an empty one.  Data
        survives the drop because the tables are external.
        """
        self.create_databases()
        current = self.state()
        out = []
        for table, (layer, schema) in tables.items():
            st = current.get((layer, table))
            location = st.location if st else f"{self.root}/{layer}/{table}/empty"
            self.register(layer, table, schema, location, replace_schema=True)
            out.append((self.databases[layer], table, location, ddl(schema)))
        return self.spark.createDataFrame(
            out, "database string, table_name string, location string, columns string")

    def create_view(self, layer: str, view: str, source_layer: str, source_table: str) -> None:
        """Serve a table of another layer as a view, without copying it."""
        self.create_databases()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS "
                       f"SELECT * FROM {self.name(source_layer, source_table)}")

    def clear(self, layer: str, table: str, schema: T.StructType) -> str:
        """Delete every row, keeping the schema and registration (publishes an empty table)."""
        return self.publish(layer, table, self.spark.createDataFrame([], schema), None)

    def widen(self, layer: str, table: str, columns: dict[str, str]) -> str:
        """Change stored column types to wider ones: rewrite, re-register, refresh metadata."""
        cur = self.stored(layer, table)
        if cur is None:
            raise ValueError(f"{layer}.{table} has never been published")
        df = self.read(layer, table, cur)
        widened = df.select(*[F.col(c).cast(columns[c]).alias(c) if c in columns else F.col(c)
                              for c in df.columns])
        return self.publish(layer, table, widened, cur.last_delivery, replace_schema=True)


def same_rows(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows present in only one of ``a`` and ``b`` (multiset difference both ways)."""
    cols = list(columns or a.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).unionByName(b.exceptAll(a))
