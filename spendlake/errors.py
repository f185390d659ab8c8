"""Exceptions raised to fail a job rather than produce an incorrect or partial result."""


class SpendlakeError(Exception):
    """Base class for all errors that the library raises explicitly."""


class IntegrityError(SpendlakeError):
    """Rows violate a key constraint, referential integrity or a control total."""


class EmptyLoadError(IntegrityError):
    """A load would overwrite a non-empty table with no rows."""


class OversizedDocumentError(SpendlakeError):
    """A document would exceed its size limit."""


class TargetStateError(SpendlakeError):
    """A directory or database is not in the state that the job requires."""


class EmptyTrainingSetError(SpendlakeError):
    """A model's training set is empty."""
