"""Exceptions that callers can handle. Each defines its CLI exit code."""


class CensusError(Exception):
    """Base class for all ipcensus exceptions."""

    exit_status = 9


class InputFolderMissing(CensusError):
    """The input log directory does not exist."""

    exit_status = 1


class OutputFolderMissing(CensusError):
    """The output directory does not exist."""

    exit_status = 2


class InvalidWorkerRange(CensusError):
    """The requested worker range is empty or out of bounds for the run."""

    exit_status = 3


class UnfinishedWorkers(CensusError):
    """The collect step was requested before all workers in the cycle had finished."""

    exit_status = 4


class ResultExists(CensusError):
    """The result directory already exists and cannot be overwritten."""

    exit_status = 5


class RunStopped(CensusError):
    """The run was stopped on request and can be restarted."""

    exit_status = 6


class SharedFolderMissing(CensusError):
    """A cluster session has no shared directory configured that all executors can access."""

    exit_status = 7


class StaleResult(CensusError):
    """The run had nothing to publish, and stale output from a previous run still exists."""

    exit_status = 8
