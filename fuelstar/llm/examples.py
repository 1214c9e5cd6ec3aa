"""Labelled texts to learn from: a sample of bounded size, however large the tables are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents whose id falls into one of ``folds`` equal parts; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Join at most ``per_class`` rows of each class (0 and 1) of ``labels`` with their texts.

    Rows are chosen by a hash of doc_id. Returns doc_id, text, label (int) and
    weight (double): the weights restore each class's share among all labels.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    pick = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    # The limits bound the side that is broadcast.
    chosen = F.broadcast(pick(0).unionAll(pick(1)))
    count = known.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    weight = [max(n / per_class, 1.0) for n in count]
    return docs.select("doc_id", "text").join(chosen, "doc_id").withColumn(
        "weight", F.when(F.col("label") == 1, weight[1]).otherwise(weight[0])
    )
