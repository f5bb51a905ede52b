"""Exceptions raised by tripgauge jobs."""


class TripgaugeError(Exception):
    """Base class for all tripgauge exceptions."""


class CheckFailedError(TripgaugeError):
    """A job ran to completion, but a quality gate or reproducibility check failed."""


class SettingsError(TripgaugeError):
    """A setting is unknown or has an invalid value."""


class SchemaError(TripgaugeError):
    """A required column is missing or has the wrong data type."""


class MissingInputError(TripgaugeError):
    """A required table, state, model or report does not exist."""


class IncompatibleInputError(TripgaugeError):
    """Saved state, a saved model or a run record is incompatible with this library."""


class TooFewRowsError(TripgaugeError):
    """There are too few rows to fill every split or fold, or to fit on."""


class TooManyRowsError(TripgaugeError):
    """A table that must be small, such as a calendar, exceeds its row limit."""
