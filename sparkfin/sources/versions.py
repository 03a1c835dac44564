"""Versioned folders: every write lands in a new ``version=...`` folder and nothing is deleted.

A writer finishes a version by writing its ``committed`` marker after the data. Readers take the
newest committed version, so a refresh replaces what readers see as a whole, a failed write is
never visible, and earlier versions stay until their owner removes them. Version names sort by
creation time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PREFIX = "version="
MARKER = "committed"


def new_version(path: str, kind: str = "full") -> str:
    """A fresh version folder below ``path``; ``kind`` is recorded in its name."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{path.rstrip('/')}/{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}-{kind}"


def commit(spark: SparkSession, version: str) -> None:
    """Mark ``version`` as complete; call after all of its data is written."""
    spark.createDataFrame([("ok",)], "value string").coalesce(1).write.text(f"{version}/{MARKER}")


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed version folders below ``path``, oldest first.

    A path that does not exist has none; any other failure to list it is raised.

    The listing reads only file paths (the ``binaryFile`` source skips contents that are not
    selected), one marker file per version.
    """
    try:
        markers = (spark.read.format("binaryFile").load(f"{path.rstrip('/')}/{PREFIX}*/{MARKER}/part-*")
                   .select(F.regexp_extract("path", rf"/({PREFIX}[^/]+)/{MARKER}/[^/]+$", 1).alias("v"))
                   .distinct().collect())
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return []
    return sorted(r["v"] for r in markers if r["v"])


def latest_version(spark: SparkSession, path: str) -> str:
    """Full path of the newest committed version; raises ``FileNotFoundError`` when there is none."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version below {path}")
    return f"{path.rstrip('/')}/{versions[-1]}"


def version_kind(name: str) -> str:
    return name.rsplit("-", 1)[-1]
