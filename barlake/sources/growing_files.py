"""A streaming source of lines from text files that still grow.

Spark's own file source reads each file once.  Here the stream's offset says how far each file has been read, so
lines that are appended later arrive too, once each, also after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

#: Bytes that one task reads of a file, apart from the line that crosses the border.
SPLIT = 64_000_000
TAIL = 65_536


@dataclass
class Part(InputPartition):
    """The lines of a file that begin in [start, end)."""

    path: str
    start: int
    end: int


class LineReader(DataSourceStreamReader):
    def __init__(self, folder: str, suffix: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        self.suffix = suffix

    def initialOffset(self) -> dict:
        return {}

    def _complete(self, path: str, size: int) -> int:
        """Where the last whole line of a file ends; what follows is still being written."""
        with self.files.open_input_file(path) as file:
            end = size
            while end > 0:
                start = max(0, end - TAIL)
                file.seek(start)
                at = file.read(end - start).rfind(b"\n")
                if at >= 0:
                    return start + at + 1
                end = start
        return 0

    def latestOffset(self) -> dict:
        found = self.files.get_file_info(fs.FileSelector(self.folder, recursive=True))
        return {f.path: self._complete(f.path, f.size) for f in found if f.type == fs.FileType.File and f.path.endswith(self.suffix)}

    def partitions(self, start: dict, end: dict) -> list[Part]:
        ranges = [(path, start.get(path, 0), stop) for path, stop in sorted(end.items())]
        return [Part(path, at, min(at + SPLIT, stop)) for path, first, stop in ranges for at in range(first, stop, SPLIT)]

    def read(self, partition: Part) -> Iterator[tuple[str, int, str]]:
        name = partition.path.rsplit("/", 1)[-1]
        with BufferedReader(self.files.open_input_file(partition.path), 1 << 20) as file:
            at = partition.start
            if at:  # the rest of a line that began earlier belongs to the part before
                file.seek(at - 1)
                at += len(file.readline()) - 1
            while at < partition.end:
                line = file.readline()
                yield name, at + 1, line.removesuffix(b"\n").decode("utf-8", "replace")
                at += len(line)


class GrowingLines(DataSource):
    """Lines as (file_name, line_no, line); options: path (a folder) and suffix of the files to read (default .csv).

    line_no is 1 for a file's first line and rises along the file by each line's length in bytes.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file_name string, line_no long, line string"

    def streamReader(self, schema: StructType) -> LineReader:
        return LineReader(self.options["path"], self.options.get("suffix", ".csv"))


def growing_lines(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """The lines of all files below a folder as a stream that follows what is appended to them."""
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format(GrowingLines.name()).option("path", folder).option("suffix", suffix).load()
