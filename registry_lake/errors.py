"""Exceptions that abort a job."""


class RegistryError(Exception):
    """Base class for this library's exceptions."""


class InvalidArchivesError(RegistryError):
    """Raised in strict mode when archives are missing, unreadable, of unknown type, or lack their data file."""


class TypeConversionError(RegistryError):
    """Raised in strict mode when codes or amounts cannot be cast to their target type."""


class IncompleteStageError(RegistryError):
    """Raised when a stage depends on an upstream table whose latest load is incomplete."""


class RunStopped(RegistryError):
    """Raised to interrupt a run intentionally when testing failure recovery."""


class InputChangedError(RegistryError):
    """Raised when an interrupted load is resumed with input that is missing rows it has already written."""

    def __init__(self, load: str, table: str):
        super().__init__(
            f"Load {load} of {table} began with other input. Restore that input or use a new run stamp."
        )
