"""Parquet table store with layers, versions and idempotent segments.

Layout: ``<root>/<layer>/<table>/v<NNNNNNNNNN>/<segment>/part-*.parquet``.

* A table is read from its newest *committed* version (one holding a
  ``_COMMITTED`` marker), all segments together.
* ``replace`` writes a new version, so a job may rewrite a table it is
  reading from (bronze enrichment) without losing its input.
* ``append`` writes one named segment of the current version in overwrite
  mode. Re-running a step with the same segment name replaces its own output
  instead of adding to it, which makes interrupted steps safe to repeat.

Metadata (markers, the step log) goes through the Hadoop FileSystem API, so
the same code runs on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from bookmart.schemas import LAYER_OF

_VERSION_RE = re.compile(r"^v(\d{10})$")
_MARKER = "_COMMITTED"


class FileSystem:
    """Driver-side file metadata operations through Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def list_names(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: temporary name, then rename."""
        p, fs = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if fs.exists(p):
            fs.delete(p, False)
        fs.rename(tmp, p)

    def read_text(self, path: str) -> str | None:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


class Warehouse:
    """Bronze, silver and gold layers of parquet tables under one root folder."""

    LAYERS = ("bronze", "silver", "gold", "audit", "search")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- layout -----------------------------------------------------------
    def create_layers(self) -> list[str]:
        """Create every layer folder that is missing and list the layers."""
        for layer in self.LAYERS:
            self.fs.mkdirs(f"{self.root}/{layer}")
        return [n for n in self.fs.list_names(self.root) if n in self.LAYERS]

    def table_dir(self, table: str, layer: str | None = None) -> str:
        return f"{self.root}/{layer or LAYER_OF.get(table, 'audit')}/{table}"

    def _versions(self, table: str, layer: str | None) -> list[int]:
        tdir = self.table_dir(table, layer)
        out = []
        for name in self.fs.list_names(tdir):
            m = _VERSION_RE.match(name)
            if m and self.fs.exists(f"{tdir}/{name}/{_MARKER}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version_dir(self, table: str, layer: str | None = None) -> str | None:
        versions = self._versions(table, layer)
        if not versions:
            return None
        return f"{self.table_dir(table, layer)}/v{versions[-1]:010d}"

    def exists(self, table: str, layer: str | None = None) -> bool:
        return self.current_version_dir(table, layer) is not None

    def segments(self, table: str, layer: str | None = None) -> list[str]:
        vdir = self.current_version_dir(table, layer)
        if vdir is None:
            return []
        names = [n for n in self.fs.list_names(vdir) if not n.startswith("_") and not n.endswith(".tmp")]
        return [n for n in names if self.fs.exists(f"{vdir}/{n}/_SUCCESS")]  # Spark writes this last

    # -- data -------------------------------------------------------------
    def read(self, table: str, layer: str | None = None, exclude_segment: str | None = None) -> DataFrame:
        """The table's current rows, optionally leaving out one segment."""
        vdir = self.current_version_dir(table, layer)
        if vdir is None:
            raise FileNotFoundError(f"table {table} has not been written")
        segs = [s for s in self.segments(table, layer) if s != exclude_segment]
        paths = [f"{vdir}/{s}" for s in segs]
        if not paths:
            # Keep the schema of the first segment, with no rows.
            first = self.segments(table, layer)[0]
            return self.spark.read.parquet(f"{vdir}/{first}").limit(0)
        return self.spark.read.parquet(*paths)

    def read_segment(self, table: str, segment: str, layer: str | None = None) -> DataFrame:
        """The rows one append wrote (for example the inserts of one load step)."""
        vdir = self.current_version_dir(table, layer)
        if vdir is None or segment not in self.segments(table, layer):
            raise FileNotFoundError(f"table {table} has no segment {segment}")
        return self.spark.read.parquet(f"{vdir}/{segment}")

    def replace(self, table: str, df: DataFrame, layer: str | None = None) -> DataFrame:
        """Write df as a new committed version of the table and return the stored rows."""
        versions = self._versions(table, layer)
        tdir = self.table_dir(table, layer)
        existing = [
            int(m.group(1)) for m in (_VERSION_RE.match(n) for n in self.fs.list_names(tdir)) if m
        ]
        nxt = max(existing + versions + [0]) + 1
        vdir = f"{tdir}/v{nxt:010d}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{vdir}/base")
        self.fs.write_text(f"{vdir}/{_MARKER}", "")
        return self.read(table, layer)

    def append(self, table: str, df: DataFrame, segment: str, layer: str | None = None) -> None:
        """Write df as the named segment of the current version (replacing that segment only)."""
        vdir = self.current_version_dir(table, layer)
        if vdir is None:
            self.replace(table, df.limit(0), layer)
            vdir = self.current_version_dir(table, layer)
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{vdir}/{segment}")

    def count(self, table: str, layer: str | None = None) -> int:
        return self.read(table, layer).count() if self.exists(table, layer) else 0

    # -- step log ---------------------------------------------------------
    def step_done(self, job: str, step: str) -> bool:
        return self.fs.exists(f"{self.root}/_jobs/{job}/{step}.done")

    def mark_step(self, job: str, step: str) -> None:
        self.fs.write_text(f"{self.root}/_jobs/{job}/{step}.done", step)

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every stored table as a temporary view named prefix + table."""
        names = []
        for layer in self.LAYERS:
            for table in self.fs.list_names(f"{self.root}/{layer}"):
                if self.exists(table, layer):
                    self.read(table, layer).createOrReplaceTempView(prefix + table)
                    names.append(prefix + table)
        return names
