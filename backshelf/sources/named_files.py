"""Files whose names matter to their readers, such as the pages of a web site.

Spark names the files that it writes. Rows are therefore written in one folder for each
wanted name, and the single file of each then takes that name. Only names are moved,
by the file system of the target folder, never rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from backshelf.sources.snapshots import file_system


def write_named(rows: DataFrame, folder: str, form: str, options: dict[str, str] | None = None) -> None:
    """Write ``rows`` (name, ...) into ``folder``, one file for each ``name``.

    All rows of a name must lie in one partition. Names must not exist yet.
    """
    parts = f"{folder}/_{uuid.uuid4().hex}"
    rows.write.partitionBy("name").options(**(options or {})).format(form).save(parts)
    fs, parts_path = file_system(rows.sparkSession, parts)
    path = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    for group in fs.listStatus(parts_path):
        if group.isDirectory():
            (written,) = [s.getPath() for s in fs.listStatus(group.getPath()) if not s.getPath().getName().startswith((".", "_"))]
            name = group.getPath().getName().removeprefix("name=")
            if not fs.rename(written, path(f"{folder}/{name}")):
                raise FileExistsError(f"{folder}/{name}")
    fs.delete(parts_path, True)
