"""Shared storage access from Spark tasks, for files that Spark's writers cannot produce."""

import os
import re

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path on a mounted disk, HDFS, S3 or GCS to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
