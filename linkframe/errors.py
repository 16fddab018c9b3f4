"""Exceptions raised by linkframe jobs."""


class LinkframeError(Exception):
    """Base exception for errors in a job or its data."""


class JobError(LinkframeError):
    """The job configuration is incomplete, inconsistent or incompatible with its source."""


class RecordIdError(LinkframeError):
    """The declared key does not uniquely identify the source's records."""


class StoreError(LinkframeError):
    """A store lacks a table, was made for another job, or was changed by somebody else in the meantime."""


class ConvergenceError(LinkframeError):
    """An iterative job failed to converge."""
