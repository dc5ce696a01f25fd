"""Exceptions that require intervention from the data owner."""


class ColumnClash(ValueError):
    """Two columns would end up with the same name."""


class KeyConflict(ValueError):
    """A load contains conflicting records for the same key, with no tiebreaker."""


class ColumnTypeChanged(ValueError):
    """A bronze column's inferred type has widened since a downstream table was built."""


class CheckpointMissing(RuntimeError):
    """A table contains streaming batches, but the checkpoint that tracks their IDs is missing."""


class RefreshFailed(RuntimeError):
    """At least one stage of a refresh failed."""


class IncompleteWrite(RuntimeError):
    """A table's last rewrite was interrupted, so another write would build on incomplete data."""
