"""Quoting for dynamic column names."""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
