"""User-facing exceptions that explain why a run failed."""


class BackhaulError(Exception):
    """Base class for errors raised by this package."""


class HeaderError(BackhaulError, ValueError):
    """Raised when a feed lacks a required column or its columns conflict with the other feed's."""


class MissingFeedError(BackhaulError):
    """Raised when a run requires both feeds and one has no input file."""


class NoDataError(BackhaulError):
    """Raised when no data has been published at a location yet."""
