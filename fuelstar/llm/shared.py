"""Tables that a job writes on its way, so that a lost executor never costs more than one step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fuelstar.session import work_dir


# Parquet settings for rows of megabytes. A reader holds thousands of rows of a row group at once, and a
# writer by default first looks at its size after a hundred rows. Dictionaries don't pay in such small groups.
LARGE_ROWS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def keep(table: DataFrame, name: str, **options) -> DataFrame:
    """Write ``table`` to a new folder of the session's shared work folder and read it back.

    What follows starts from the written files: it neither repeats the work
    before it nor depends on the executors that did it. ``options`` go to the
    writer, such as ``LARGE_ROWS``.
    """
    spark = table.sparkSession
    path = f"{work_dir(spark)}/fuelstar/llm/{name}-{uuid.uuid4().hex}"
    table.write.options(**options).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
