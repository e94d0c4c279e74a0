"""Fewer, larger files for folders of text lines that a stream fills with many small ones.

Nothing is moved or deleted.  A compaction writes the lines of small files anew and then, in one step, a manifest that names
the files it replaces.  Readers skip those and read the new ones.  A compaction that stops before its manifest
changes nothing, and the next one starts over.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.files import is_missing

#: Manifests and rewritten files, beside the stream's own folders; readers of the plain folder skip names with an underscore.
COMPACTED, MANIFESTS = "_compacted", "_manifests"
_MANIFEST = "replaced array<string>, written string"


def _manifests(spark: SparkSession, folder: str) -> list:
    try:
        return spark.read.schema(_MANIFEST).parquet(posixpath.join(folder, MANIFESTS)).collect()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return []


def current_files(spark: SparkSession, folder: str, bucket: str = "bucket") -> list[tuple[str, str]]:
    """``(base folder, file)`` of all files that hold the lines now."""
    manifests = _manifests(spark, folder)
    replaced = {path for manifest in manifests for path in manifest["replaced"]}
    bases = [folder, *(posixpath.join(folder, COMPACTED, manifest["written"]) for manifest in manifests)]
    schema = f"value string, {bucket} string"
    # Spark lists files as URLs and reads them by path.
    found = [(base, unquote(path)) for base in bases for path in spark.read.schema(schema).text(base).inputFiles()]
    return [(base, path) for base, path in found if path not in replaced]


def _lines(spark: SparkSession, files: list[tuple[str, str]], bucket: str) -> DataFrame:
    lines = spark.createDataFrame([], f"{bucket} string, value string")
    for base in sorted({base for base, _ in files}):
        reader = spark.read.schema(f"value string, {bucket} string").option("basePath", base).option("lineSep", "\n")
        lines = lines.unionByName(reader.text([path for own, path in files if own == base]))
    return lines


def compact_lines(spark: SparkSession, folder: str, bucket: str = "bucket") -> int:
    """Rewrite the files of every bucket that has several; returns how many files were replaced.

    Each bucket's lines go to files of the size that adaptive execution advises, so a large bucket keeps several.
    Lines that the stream adds meanwhile stay in their own files until the next call.
    """
    by_bucket: dict[str, list] = {}
    for base, path in current_files(spark, folder, bucket):
        by_bucket.setdefault(posixpath.basename(posixpath.dirname(path)), []).append((base, path))
    small = [file for files in by_bucket.values() if len(files) > 1 for file in files]
    if not small:
        return 0
    name = uuid.uuid4().hex
    lines = _lines(spark, small, bucket).hint("rebalance", F.col(bucket))
    lines.write.partitionBy(bucket).text(posixpath.join(folder, COMPACTED, name))
    manifest = spark.createDataFrame([([path for _, path in small], name)], _MANIFEST)
    manifest.coalesce(1).write.mode("append").parquet(posixpath.join(folder, MANIFESTS))
    return len(small)


def read_lines(spark: SparkSession, folder: str, bucket: str = "bucket") -> DataFrame:
    """``(bucket, line)`` of every line, from compacted files where there are some."""
    return _lines(spark, current_files(spark, folder, bucket), bucket).select(bucket, F.col("value").alias("line"))
