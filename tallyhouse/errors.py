"""Exceptions raised by Tallyhouse jobs."""


class TallyhouseError(Exception):
    """Base class for all Tallyhouse exceptions."""


class MissingInputError(TallyhouseError):
    """A required file, folder or stored table does not exist."""


class InvalidDataError(TallyhouseError):
    """The input failed validation, so no data was overwritten."""


class ReconciliationError(TallyhouseError):
    """What was written does not add up to what should have been written."""


class StorageError(TallyhouseError):
    """Storage is not configured for the job, or a concurrent write caused a conflict."""


class StepFailedError(TallyhouseError):
    """A named step of a multi-step job failed; the original exception is chained."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step
