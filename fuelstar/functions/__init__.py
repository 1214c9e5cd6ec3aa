"""Column expressions shared by the jobs; all are built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row before later steps use it.

    Catalyst treats projections as cheap and may copy a computed column into
    each later expression, filter or lambda that refers to it. For array-heavy
    parsing that repeats the whole parse. Passing the row through a one-element
    ``inline`` (a generator) is a boundary projections are not merged across and
    filters on its output are not pushed below, so the work is done exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))

