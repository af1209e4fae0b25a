"""Claims on output folders that a job replaces.

Streaming jobs replace their result folder after every update. A job may
only replace a folder it created: before it starts, it claims the folder by
writing a marker file next to it (``<folder>.owner``) that names the job
(its checkpoint folder). A folder that already exists without this job's
marker is refused, so a mistyped path never deletes someone else's data. The
marker sits beside the folder, not inside it, so replacing the folder's
contents never removes the claim, and a restarted job finds its own claim.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.sources.paths import filesystem


def _read_marker(fs, marker) -> str:
    stream = fs.open(marker)
    try:
        data = bytearray()
        while True:
            b = stream.read()
            if b < 0:
                break
            data.append(b)
        return data.decode("utf-8")
    finally:
        stream.close()


def claim_output(spark: SparkSession, path: str, owner: str) -> None:
    """Allow the job ``owner`` to replace ``path``; raise ``FileExistsError`` if
    the folder exists and belongs to no job or to another one."""
    fs, target = filesystem(spark, path.rstrip("/"))
    marker = target.suffix(".owner")
    if fs.exists(marker):
        current = _read_marker(fs, marker)
        if current != owner:
            raise FileExistsError(f"{path} belongs to another job ({current})")
        return
    if fs.exists(target):
        raise FileExistsError(f"{path} exists and was not created by this job")
    out = fs.create(marker, False)
    try:
        out.write(bytearray(owner.encode("utf-8")))
    finally:
        out.close()
