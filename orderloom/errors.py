"""Exceptions raised when a job cannot run."""


class OrderloomError(Exception):
    """Base class for the library's exceptions."""


class InputNotReadyError(OrderloomError):
    """The input is missing tables, columns or rows that the job requires."""


class ResetRefused(OrderloomError):
    """Truncating the dimension tables would orphan the fact rows that reference them."""


class SnapshotExistsError(OrderloomError):
    """The history already contains a snapshot with this capture time."""


class ConcurrentModificationError(OrderloomError):
    """Another job modified the warehouse after this one opened it."""


class NoSharedFolderError(OrderloomError):
    """The cluster has no shared folder configured that all executors can access."""
