"""Exceptions raised when a job cannot process its input."""


class WattmartError(Exception):
    """Base class for all wattmart exceptions."""


class MissingColumnsError(WattmartError):
    """A source or table is missing required columns."""


class QualityError(WattmartError):
    """A data-quality check failed while checks are enforced."""


class ModelError(WattmartError):
    """A model cannot be fitted or tested on the given rows."""


class FetchError(WattmartError):
    """The feed API cannot be called, or page requests still failed after all retries."""
