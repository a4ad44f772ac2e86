"""Exceptions raised by docforge."""


class DocforgeError(Exception):
    """Base class for all docforge exceptions."""


class ConfigError(DocforgeError):
    """A configuration is unreadable, incomplete or references something that does not exist."""


class SourceError(DocforgeError):
    """A source or SQL step could not be read."""

    def __init__(self, view: str, cause: Exception | str):
        super().__init__(f"cannot read view {view!r}: {cause}")
        self.view = view


class FieldError(DocforgeError):
    """Columns do not match the expected field names or index mapping."""


class ModelError(DocforgeError):
    """The training data exceeds a model's capacity."""


class PublishError(DocforgeError):
    """A target cannot transition to the requested state. Its readers are unaffected."""
