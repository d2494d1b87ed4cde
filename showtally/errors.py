"""Exceptions raised by jobs."""


class InputError(ValueError):
    """An input failed validation due to missing columns, wrong types or an ambiguous key. No data was modified."""


class MissingExportError(InputError):
    """The feed has no export for the requested date."""


class MissingTableError(InputError):
    """The requested report table has not been written yet."""


class ConflictError(RuntimeError):
    """Concurrent writers changed the same dates of a report. The later writer committed nothing and can be retried."""


class LoadError(RuntimeError):
    """A database table's contents do not match the rows loaded into it."""
