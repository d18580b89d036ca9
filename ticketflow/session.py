"""Making Python packages importable on executors.

``classify`` runs Python on executors, so the worker processes must be able
to import this package (and the module that defines the model client), even
when the driver was started from another folder. ``ship_packages`` zips each
package in memory once per application, writes the archive to the shared
folder the session names in ``spark.checkpoint.dir`` and adds it with
``addPyFile``, so every executor fetches the same file.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from types import ModuleType

from pyspark.sql import SparkSession

_shipped: set[tuple[str, str]] = set()


def ship_packages(spark: SparkSession, *packages: ModuleType) -> None:
    """Add each top-level package to the executors' Python path."""
    app = spark.sparkContext.applicationId
    for package in packages:
        if "." in package.__name__:
            raise ValueError(f"ship the top-level package, not {package.__name__}")
        key = (app, package.__name__)
        if key in _shipped:
            continue
        archive = _write_archive(spark, package.__name__, _zip_package(package))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(key)


def _zip_package(package: ModuleType) -> bytes:
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            if "__pycache__" in dirpath:
                continue
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buffer.getvalue()


def _write_archive(spark: SparkSession, name: str, data: bytes) -> str:
    """Store the archive in the shared checkpoint folder and return its path.

    A local-mode session without a checkpoint folder uses a local temporary
    folder instead; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a shared folder to ship Python packages.")
        path = os.path.join(tempfile.mkdtemp(prefix=f"{name}-pyfiles-"), f"{name}.zip")
        with open(path, "wb") as fh:
            fh.write(data)
        return path
    path = f"{shared.rstrip('/')}/pyfiles/{uuid.uuid4().hex}/{name}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return path
