"""Exceptions and warnings raised by the library."""


class WindrowError(Exception):
    """Base class for all library-specific errors."""


class SchemaError(WindrowError):
    """A required column is missing or has the wrong type."""


class SourceError(WindrowError):
    """A table cannot be opened."""


class InvalidRequestError(WindrowError):
    """A tag spec or date spec cannot be parsed."""


class UnknownMetricError(WindrowError):
    """The requested metric is not in the dictionary."""


class UnknownTagError(WindrowError):
    """A requested tag key or value is not in the dictionary."""


class UndecodableCellError(WindrowError):
    """A data cell cannot be decoded into a point."""


class DictionaryFullError(WindrowError):
    """There are not enough free UIDs for the new names of a given kind."""


class UnknownMetricWarning(UnknownMetricError, UserWarning):
    """A job returned no rows because its metric is unknown. The CLI treats this as an error."""


class UnknownTagWarning(UserWarning):
    """An unknown tag was dropped from the filter, so the result is broader than requested."""


def check_choice(name: str, value: str, *allowed: str) -> None:
    """Raise ``ValueError`` unless the value of argument ``name`` is one of ``allowed``."""
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}; got {value!r}")
