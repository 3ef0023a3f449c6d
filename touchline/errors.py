"""User-facing exceptions raised by jobs."""


class TouchlineError(Exception):
    """Base class for errors whose message is shown to the user verbatim."""


class MissingInputError(TouchlineError):
    """A required table, file or model does not exist."""


class MissingColumnError(MissingInputError):
    """An input table is missing a required column."""


class SettingsMismatchError(TouchlineError):
    """The feature settings used for scoring differ from those the model was trained with."""


class DataQualityError(TouchlineError):
    """Data violates a constraint that downstream steps depend on."""


class StatementError(TouchlineError):
    """A user-supplied SQL statement cannot be executed."""


class OutputConflictError(TouchlineError):
    """A write would conflict with files owned by another writer."""
