"""Snapshot exports to plain directories that can be read without the producer's catalog."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame

from tierflow import __version__
from tierflow.storage.filesystem import Location
from tierflow.storage.parquet import compact_writer


def export_snapshot(
    df: DataFrame,
    destination: str,
    name: str,
    partition_by: Sequence[str] = (),
    unless_current: bool = False,
) -> str:
    """Write ``df`` as plain Parquet to ``destination/name`` and return that path.

    The previous snapshot stays readable until the new one is fully written to a hidden staging
    directory. The two are then swapped, so at most two copies exist. With ``unless_current``, the
    write is skipped if the existing snapshot was built from the same input files as ``df``.

    A marker file next to the directory identifies it as an export. A non-empty directory without
    a marker belongs to another writer and raises ``FileExistsError``.
    """
    parent = Location(df.sparkSession, destination)
    snapshot_dir = recover_snapshot(parent, name)
    marker = parent / f"_{name}.export"
    if not marker.exists():
        if snapshot_dir.children():
            raise FileExistsError(
                f"{snapshot_dir.uri} holds files that no export wrote"
            )
        marker.write_text("")
    digest = _compute_lineage_digest(df) if unless_current else ""
    digest_file = snapshot_dir / "_origin"
    if digest and digest_file.exists() and digest_file.read_text() == digest:
        return snapshot_dir.uri

    if partition_by:
        df = df.hint("rebalance", *partition_by)
    staging_dir = parent.written_child(
        f"_{name}.spare", compact_writer(df).partitionBy(*partition_by)
    )
    (staging_dir / digest_file.name).write_text(digest)
    if snapshot_dir.exists():
        snapshot_dir.move_to(parent / f"_{name}.leaving")
    staging_dir.move_to(snapshot_dir)
    return recover_snapshot(parent, name).uri


def recover_snapshot(parent: Location, name: str) -> Location:
    """Complete any interrupted directory swap and return the snapshot directory."""
    snapshot_dir = parent / name
    staging_dir = parent / f"_{name}.spare"
    previous_dir = parent / f"_{name}.leaving"
    if previous_dir.exists():
        if not snapshot_dir.exists():
            staging_dir.move_to(snapshot_dir)
        previous_dir.move_to(staging_dir)
    return snapshot_dir


def _compute_lineage_digest(df: DataFrame) -> str:
    """Hash the library version, schema and input file paths. Spark never reuses a file name."""
    parts = [__version__, df.schema.json(), *sorted(df.inputFiles())]
    return sha256("\n".join(parts).encode()).hexdigest()
