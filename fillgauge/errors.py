"""Input validation errors."""


class SchemaError(ValueError):
    """Raised when a column is missing or has an unsupported name or type."""


class DuplicateTradesError(ValueError):
    """Trades that must be unique occur more than once."""
