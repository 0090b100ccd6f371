"""Read the lines of all matching files in a folder, each with its source file path.

Spark's readers skip hidden files, whose names start with ``_`` or ``.``. These are copied to a mirror folder
under names that Spark accepts, and their lines keep the original path.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cartclock.operators.frames import union_all
from cartclock.sources import files
from cartclock.sources.copying import copy_missing_files
from cartclock.sources.tables import create_file_stream_reader, create_small_df
from cartclock.workspace import create_scratch_folder

_TEXT_SCHEMA = "file_path string, split_start bigint, line_text string"
_HIDDEN_PREFIXES = ("_", ".")
_MIRROR_PREFIX = "x"
# The folder in which a Spark job stages its uncommitted output.
_TEMPORARY_FOLDER = "_temporary"
_LATER_SPLIT_LINE_NO = 2**63 - 1
_CONCURRENT_READS = 32


class TextFiles(NamedTuple):
    """The ``lines`` (file_path, line_no, line_text) and ``headers`` (file_path, header) of a set of files."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> "TextFiles":
        """Build an instance by extracting each file's header from ``lines_df``, which requires an extra scan."""
        first_split_df = lines_df.filter(F.col("line_no") < _LATER_SPLIT_LINE_NO)
        return cls(
            lines_df,
            first_split_df.groupBy("file_path").agg(
                F.min_by("line_text", "line_no").alias("header")
            ),
        )


@dataclass(frozen=True)
class TextFolder:
    """The files in ``path`` whose names end in ``suffix``. Subfolders are listed only if ``recursive``.

    Each ``file_path`` starts with the folder's basename.
    """

    spark: SparkSession
    path: str
    suffix: str = ""
    recursive: bool = False

    def read(self) -> TextFiles:
        """Read all files. Fetching a header reads only the file's first line, so the text is scanned just once."""
        names = list(self._names("*"))
        hidden_names = list(filter(_is_hidden, names))
        text_dfs = [create_small_df(self.spark, [], _TEXT_SCHEMA)]
        if len(hidden_names) < len(names):
            text_dfs.append(self._visible_text(self.spark.read))
        if hidden_names:
            mirror_path = create_scratch_folder(self.spark)
            self._copy(hidden_names, mirror_path)
            text_dfs.append(self._mirrored_text(self.spark.read, mirror_path))

        with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
            first_lines = pool.map(
                lambda name: files.read_first_line(self.spark, f"{self.path}/{name}"),
                names,
            )
            headers_df = create_small_df(
                self.spark, zip(names, first_lines), "name string, line binary"
            )
        header = _strip_carriage_return(F.col("line").cast("string")).alias("header")
        return TextFiles(
            with_line_order(union_all(text_dfs)),
            headers_df.select(self._file_path(F.col("name")), header),
        )

    def stream(self, mirror_path: str, files_per_batch: int) -> DataFrame:
        """Stream the folder and the copies made by ``mirror_hidden``. Apply ``with_line_order`` to each micro-batch."""
        files.make_folder(self.spark, mirror_path)
        visible_df = self._visible_text(
            create_file_stream_reader(self.spark, files_per_batch)
        )
        return visible_df.union(
            self._mirrored_text(
                create_file_stream_reader(self.spark, files_per_batch), mirror_path
            )
        )

    def mirror_hidden(self, mirror_path: str) -> None:
        """Copy the hidden files that Spark would skip to ``mirror_path``, unless they are already there."""
        self._copy(list(filter(_is_hidden, self._names("[_.]*"))), mirror_path)

    def _names(self, pattern: str) -> Iterator[str]:
        names = (
            files.walk(self.spark, self.path)
            if self.recursive
            else files.names(self.spark, self.path, pattern)
        )
        return (
            name
            for name in names
            if fnmatchcase(name, f"*{self.suffix}")
            and _TEMPORARY_FOLDER not in name.split("/")
        )

    def _copy(self, names: list[str], mirror_path: str) -> None:
        def get_target_path(name: str) -> str:
            return "/".join(
                [
                    mirror_path,
                    *(_MIRROR_PREFIX + component for component in name.split("/")),
                ]
            )

        copy_missing_files(
            self.spark,
            {f"{self.path}/{name}": get_target_path(name) for name in names},
            via=mirror_path,
        )

    def _visible_text(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        relative_path = self._name_below(self.path)
        if self.recursive:
            text_df = _scan(
                reader.option("pathGlobFilter", f"*{self.suffix}"),
                files.escape_glob(self.path),
            )
            return self._describe(
                text_df.filter(~relative_path.rlike("(^|/)[_.]")), relative_path
            )
        # The pattern may also match a subfolder, whose files the filter prunes before they are opened.
        text_df = _scan(reader, f"{files.escape_glob(self.path)}/[^_.]*{self.suffix}")
        return self._describe(
            text_df.filter(~relative_path.contains("/")), relative_path
        )

    def _mirrored_text(
        self, reader: DataFrameReader | DataStreamReader, mirror_path: str
    ) -> DataFrame:
        relative_path = F.regexp_replace(
            self._name_below(mirror_path), f"(^|/){_MIRROR_PREFIX}", "$1"
        )
        return self._describe(
            _scan(reader, files.escape_glob(mirror_path)), relative_path
        )

    def _name_below(self, folder: str) -> Column:
        """Return each line's file path relative to ``folder``, still percent-encoded."""
        location = files.get_encoded_location(self.spark, folder)
        uri = F.col("_metadata.file_path")
        return F.substr(uri, F.instr(uri, f"{location}/") + len(location) + 1)

    def _file_path(self, name: Column) -> Column:
        return F.concat(
            F.lit(f"{files.get_basename(self.spark, self.path)}/"), name
        ).alias("file_path")

    def _describe(self, text_df: DataFrame, encoded_path: Column) -> DataFrame:
        return text_df.select(
            self._file_path(
                F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
            ),
            F.col("_metadata.file_block_start").alias("split_start"),
            _strip_carriage_return(F.col("value")).alias("line_text"),
        )


def with_line_order(text_df: DataFrame) -> DataFrame:
    """Add a ``line_no`` that is lowest on each file's first line. Apply right after the scan, before any shuffle."""
    line_no = F.when(
        F.col("split_start") == 0, F.monotonically_increasing_id()
    ).otherwise(_LATER_SPLIT_LINE_NO)
    return text_df.select("file_path", line_no.alias("line_no"), "line_text")


def _is_hidden(name: str) -> bool:
    return any(component.startswith(_HIDDEN_PREFIXES) for component in name.split("/"))


def _scan(reader: DataFrameReader | DataStreamReader, pattern: str) -> DataFrame:
    # recursiveFileLookup stops Spark from inferring partitions from folder names.
    return reader.options(recursiveFileLookup=True, lineSep="\n").text(pattern)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
