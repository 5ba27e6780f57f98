"""Helpers for quoting Spark column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quoted(name))
