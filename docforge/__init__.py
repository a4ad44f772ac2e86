"""Build search documents from warehouse tables and publish them safely with PySpark."""

__version__ = "0.1.0"
