"""Datasets and models that later jobs reuse while their inputs stay the same.

A version is a folder of its own, written in full before a manifest file names it.
The manifest's name is a fingerprint of the input files and of the code that turns them
into results, so changed inputs or rules lead to a new version, and readers see a
whole version or none.  A version that this session replaces goes when it ends, for
frames that it has returned may still read it; versions of earlier sessions stay.
"""

from __future__ import annotations

import functools
import hashlib
import inspect
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from loanlens.functions import columns
from loanlens.operators import cleaning, dataset, events, modeling, ranks, target
from loanlens.plans.common import delete_at_exit, maintained_dir
from loanlens.sources import tables

RULES = (columns, cleaning, dataset, events, modeling, ranks, target, tables)

#: The version that this session made last, by the folder that holds all versions.
_made: dict[str, str] = {}


@functools.cache
def rules_digest() -> str:
    return hashlib.sha256("".join(inspect.getsource(module) for module in RULES).encode()).hexdigest()


def fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Changes with the name, length or time of any input file, and with the rules."""
    digest = hashlib.sha256(rules_digest().encode())
    for name in tables.TABLE_NAMES:
        path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, name))
        found, files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), []
        while found.hasNext():
            f = found.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        digest.update(repr(sorted(files)).encode())
    return digest.hexdigest()[:32]


def _manifest(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    base = maintained_dir(spark, tables_dir, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{fingerprint(spark, tables_dir)}.manifest")
    return base, path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def current(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """The folder of the version of ``name`` that belongs to the inputs as they are now, if there is one."""
    base, path, fs = _manifest(spark, tables_dir, name)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        version = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{version}")
    return f"{base}/{version}" if version and fs.exists(folder) else None


def published(spark: SparkSession, tables_dir: str, name: str, write: Callable[[str], object]) -> str:
    """The current version of ``name``; ``write`` fills the folder of a new one only where there is none."""
    found = current(spark, tables_dir, name)
    if found:
        return found
    base, manifest, fs = _manifest(spark, tables_dir, name)
    version = uuid.uuid4().hex
    folder = f"{base}/{version}"
    try:
        write(folder)
    except BaseException:
        fs.delete(spark._jvm.org.apache.hadoop.fs.Path(folder), True)
        raise
    stream = fs.create(manifest, True)
    stream.write(bytearray(version.encode()))
    stream.close()
    if base in _made:
        delete_at_exit(spark, _made[base])
    _made[base] = folder
    return folder
