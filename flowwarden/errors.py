"""Exception types that callers can handle separately."""


class MissingColumnsError(ValueError):
    """An input table lacks required columns."""


class EmptyInputError(ValueError):
    """There are no rows to fit or evaluate on."""


class MissingArtifactError(LookupError):
    """A saved scaler, model or registry entry is missing or incompatible with the features."""
