"""Exceptions that fail a job to prevent it from writing incorrect or empty results."""


class JobError(RuntimeError):
    """The job cannot continue. The message describes what the operator needs to fix."""


class MissingInputError(JobError):
    """A required table, file or model is missing or empty."""


class RowCountError(JobError):
    """Rows were dropped or duplicated between two stages."""
