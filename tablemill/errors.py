"""Exceptions raised by tablemill."""


class TablemillError(Exception):
    """Base class for all tablemill exceptions."""


class ConfigError(TablemillError, ValueError):
    """Raised when a name, setting or schema doesn't match its declaration."""


class FitError(TablemillError, ValueError):
    """Raised when the training data is unsuitable for the requested fit."""


class NotSavedError(TablemillError, LookupError):
    """Raised when a requested table or model has never been fully saved."""


class SizeLimitError(TablemillError, ValueError):
    """Raised when data that must be small, such as a config or a list of classes, exceeds its size limit."""
