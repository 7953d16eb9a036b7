"""Exceptions raised by jobs."""


class InputError(ValueError):
    """An input is missing, is empty or lacks a required column."""


class CheckFailed(RuntimeError):
    """A job's output failed validation."""


class StageFailed(RuntimeError):
    """A stage of a full run failed, so the downstream stages were not started."""
