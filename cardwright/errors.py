"""Exceptions raised by jobs."""


class CardwrightError(ValueError):
    """Base class for expected job failures. The message explains what to fix."""


class SchemaError(CardwrightError):
    """A column is missing, unknown, already present or of the wrong type."""


class ConstraintViolation(CardwrightError):
    """Rows violate a table constraint."""


class UnsafeLocationError(CardwrightError):
    """Using a directory would put input or output data at risk."""
