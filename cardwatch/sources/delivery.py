"""Input files as they are delivered: a folder of transaction text files and spreadsheet workbooks.

:class:`DeliveredFiles` stands in for the input tables that hold such files' lines and rows, so that every
loader works on either. It lists the folder once; what arrives later belongs to the next run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardwatch.functions import file_date_of, file_name_of
from cardwatch.sources.files import FILE_PATTERNS
from cardwatch.sources.transactions import read_text_lines
from cardwatch.sources.xlsx import read_xlsx_sheet, sheet_date
from cardwatch.tables import Inputs

TERMINAL_COLUMNS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
#: Suffix of a file that has been loaded; no input pattern matches it.
ARCHIVED = ".blackup"


class DeliveredFiles:
    """The files in ``folder``, at any depth, that are dated up to ``upto``; other inputs come from ``tables``."""

    def __init__(self, tables: Inputs, folder: str, upto: date):
        self.tables, self.spark, self.folder = tables, tables.spark, folder.rstrip("/")
        self.parts: dict[str, list[Row]] = {}
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.folder).select("path")
        name = file_name_of(F.col("path"))
        kind = F.coalesce(*[F.when(name.rlike(pattern), F.lit(kind)) for kind, pattern in FILE_PATTERNS.items()])
        listed = found.where(file_date_of(name) <= F.lit(upto).cast("date")).select("path", kind.alias("kind")).where("kind is not null")
        self.paths: dict[str, list[str]] = {kind: [] for kind in FILE_PATTERNS}
        for r in listed.orderBy("path").collect():  # a few files for each day
            self.paths[r.kind].append(r.path)

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.tables, name)

    def _sheet(self, kind: str, sheet: str, columns: list[str]) -> DataFrame:
        if not self.paths[kind]:
            fields = ", ".join(f"{c} string" for c in columns)
            return self.spark.createDataFrame([], f"file_path string, row_no int, {fields}")
        return read_xlsx_sheet(self.spark, self.paths[kind], sheet, columns)

    @property
    def txn_file_lines(self) -> DataFrame:
        paths = self.paths["transactions"]
        return read_text_lines(self.spark, paths) if paths else self.spark.createDataFrame([], "file_path string, line_no long, line string")

    @property
    def terminal_sheet(self) -> DataFrame:
        return self._sheet("terminals", "terminals", TERMINAL_COLUMNS)

    @property
    def blacklist_sheet(self) -> DataFrame:
        rows = self._sheet("passport_blacklist", "blacklist", ["date", "passport"])
        return rows.select("file_path", "row_no", sheet_date(F.col("date")).alias("entry_date"), "passport")

    def move_to(self, archive: str) -> None:
        """Moves the listed files below the folder ``archive``, which must be new, under their names and ``.blackup``."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.folder)
        system = root.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        base = system.makeQualified(root).toUri().getPath().rstrip("/") + "/"
        for path in [p for paths in self.paths.values() for p in paths]:
            source = hadoop.Path(path)
            target = hadoop.Path(f"{archive}/{source.toUri().getPath().removeprefix(base)}{ARCHIVED}")
            system.mkdirs(target.getParent())
            if not system.rename(source, target):
                raise OSError(f"could not move {path} to {target}")
