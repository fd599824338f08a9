"""Column expressions composed of built-in Spark functions.

All are independent of the session time zone and ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def texts(names: Sequence[str]) -> Column:
    """Build a constant string array from names, which must not contain commas.

    Avoids the JVM call per element that ``lit`` makes for a list.
    """
    return split(lit(",".join(names)), ",")
