"""Replacing a table so that its path always holds one whole table.

A replacement is written to a staging folder beside the target and swapped in
by renaming, so any Spark reader can open the target as an ordinary table.  The
earlier table is renamed to ``.<name>.replaced-<id>``, which Spark's readers
skip, and stays there for its owner to remove; only tables that this process
wrote itself are deleted when it replaces them, as a stream does after every
micro-batch.

A run that stops while it writes leaves the old table in place.  One that stops
between the two renames leaves the finished new table in its staging folder;
:func:`finish_swap`, which every replacement and the library's reader call
first, then puts it in place.

A change of some folders or files of a table (:func:`change_table`) is prepared in
full beside the table and becomes valid by one rename.  Moving its parts into the
table may stop at any point; whoever comes next moves the rest.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Tables that this process wrote, with the name of a marker file inside that no other table has.
_own_tables: dict[str, str] = {}


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path with scheme and host."""
    folder = _path(spark, path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, files.makeQualified(folder)


def _beside(spark: SparkSession, target: str, purpose: str) -> str:
    _, folder = _file_system(spark, target)
    return folder.getParent().toString().rstrip("/") + f"/.{folder.getName()}.{purpose}"


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")


def finish_swap(spark: SparkSession, target: str) -> None:
    """Put a finished replacement in place if an earlier run stopped between
    setting the old table aside and renaming the new one."""
    files, folder = _file_system(spark, target)
    _finish_changes(spark, target)
    if files.exists(folder):
        return
    pattern = _path(spark, _beside(spark, target, "staged-*/_SUCCESS"))
    done = sorted(files.globStatus(pattern) or (), key=lambda status: status.getModificationTime())
    if done:
        _rename(files, done[-1].getPath().getParent(), folder)


def swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Rename the finished folder ``staged`` to ``target``, setting aside what
    is there."""
    files, folder = _file_system(spark, target)
    name = folder.toString()
    aside = _path(spark, _beside(spark, target, f"replaced-{uuid.uuid4().hex[:12]}"))
    marker = f"_written-{uuid.uuid4().hex[:12]}"
    files.create(_path(spark, f"{staged}/{marker}")).close()
    replaced = files.exists(folder)
    if replaced:
        _rename(files, folder, aside)
    _rename(files, _path(spark, staged), folder)
    if replaced and name in _own_tables and files.exists(_path(spark, f"{aside.toString()}/{_own_tables[name]}")):
        files.delete(aside, True)
    _own_tables[name] = marker


def change_table(spark: SparkSession, target: str, added: DataFrame | None, partition_by: list[str], replaced: dict[str, DataFrame]) -> None:
    """Add rows to the table at ``target`` and replace some of its partition
    folders, named like ``month=12``, all in one step.

    The step is valid once its folder has been renamed to ``.<name>.ready-<id>``.
    Before that the table is unchanged; from then on :func:`finish_swap` completes
    it.  Earlier partition folders are set aside like replaced tables.
    """
    finish_swap(spark, target)
    step = uuid.uuid4().hex[:12]
    staged = _beside(spark, target, f"step-{step}")
    if added is not None:
        added.write.partitionBy(*partition_by).parquet(f"{staged}/added")
    for folder, rows in replaced.items():
        rows.write.parquet(f"{staged}/replaced/{folder}")
    files, _ = _file_system(spark, target)
    _rename(files, _path(spark, staged), _path(spark, _beside(spark, target, f"ready-{step}")))
    _finish_changes(spark, target)


def _finish_changes(spark: SparkSession, target: str) -> None:
    """Move the parts of every valid step that are still beside the table into it."""
    files, folder = _file_system(spark, target)
    for status in files.globStatus(_path(spark, _beside(spark, target, "ready-*"))) or ():
        ready = status.getPath().toString()
        step = ready.rpartition("-")[2]
        replaced = _path(spark, f"{ready}/replaced")
        for part in files.listStatus(replaced) if files.exists(replaced) else ():
            current = _path(spark, f"{folder.toString()}/{part.getPath().getName()}")
            if files.exists(current):
                aside = _path(spark, _beside(spark, target, f"replaced-{step}"))
                files.mkdirs(aside)
                _rename(files, current, _path(spark, f"{aside.toString()}/{current.getName()}"))
            _rename(files, part.getPath(), current)
        added = _path(spark, f"{ready}/added")
        found = files.listFiles(added, True) if files.exists(added) else None
        while found is not None and found.hasNext():
            part = found.next().getPath()
            if part.getName()[0] in "._":
                continue
            place = _path(spark, folder.toString() + part.toString().removeprefix(added.toString()))
            files.mkdirs(place.getParent())
            _rename(files, part, place)
        _rename(files, _path(spark, ready), _path(spark, _beside(spark, target, f"done-{step}")))


def staging_folder(spark: SparkSession, target: str) -> str:
    """A new folder beside ``target`` for :func:`publish_folder`."""
    return _beside(spark, target, f"staged-{uuid.uuid4().hex[:12]}")


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Put a folder of several finished tables in place of ``target`` at once."""
    _file_system(spark, target)[0].create(_path(spark, f"{staged}/_SUCCESS")).close()
    swap_in(spark, staged, target)


def replace_table(df: DataFrame, target: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as the table at ``target`` in place of any earlier one;
    returns ``target``."""
    spark = df.sparkSession
    finish_swap(spark, target)
    staged = staging_folder(spark, target)
    writer = df.write.mode("errorifexists").format(fmt)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(staged)
    swap_in(spark, staged, target)
    return target


def paths_overlap(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or lies inside the other, with paths that
    name no file system on the cluster's default one."""

    def parts(path: str) -> list[str]:
        uri = _file_system(spark, path)[1].toUri()
        return [f"{uri.getScheme()}://{uri.getAuthority()}", *filter(None, posixpath.normpath(uri.getPath()).split("/"))]

    return all(one == other for one, other in zip(parts(a), parts(b)))
