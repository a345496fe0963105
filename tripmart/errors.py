"""User-facing exceptions for actionable job failures."""


class TripmartError(Exception):
    """Base class for all tripmart exceptions."""


class ParameterError(TripmartError, ValueError):
    """A job parameter or session setting is missing or malformed."""


class MissingTableError(TripmartError):
    """A required table does not exist."""


class SchemaError(TripmartError):
    """A declared column is missing from a table or has the wrong data type."""


class QuarantineError(TripmartError):
    """A run in strict mode found rows that would otherwise be quarantined."""


class RowCountError(TripmartError):
    """A rewritten table's row count does not reconcile with the input."""


class ConcurrentWriteError(TripmartError):
    """Another run modified a table while this run was writing to it."""
