"""Name normalisation for comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name: Column | str) -> Column:
    """Normalise a name so that grouping and sorting ignore case and trailing spaces."""
    return F.upper(F.rtrim(name))
