"""Output folders at fixed paths, readable without any knowledge of stores or table versions."""

from collections.abc import Callable
from uuid import uuid4

from airtally.folders import Folder, ManagedFolder
from airtally.periods import now

_PUBLISHED_MARKER = "_published"
SUPERSEDED_SUFFIX = ".superseded"


def replace_target(target: Folder, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging folder, then swap that folder with ``target`` using two renames.

    The previous content is archived in ``<target>.superseded`` for a retention policy to remove. A non-empty target
    without the published marker is rejected. Where a rename is a copy, as in object stores, the target must not be
    read during the swap.
    """
    if target.exists() and target.names() and not (target / _PUBLISHED_MARKER).exists():
        raise FileExistsError(
            f"{target.path} holds files that were not published there"
        )
    archive_dir = Folder(target.spark, target.path.rstrip("/") + SUPERSEDED_SUFFIX)
    staging_dir = ManagedFolder(archive_dir, "draft")
    backup_dir = archive_dir / f"{now():%Y%m%dT%H%M%S}-{uuid4().hex}"
    try:
        write(staging_dir.path)
        staging_dir.add_text(_PUBLISHED_MARKER, "")
        if target.exists():
            target.move_to(backup_dir)
        staging_dir.move_to(target)
    finally:
        if backup_dir.exists() and not target.exists():
            backup_dir.move_to(target)
        staging_dir.remove()
