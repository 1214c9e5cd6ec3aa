"""Small tables built for the tests; all texts are made up."""

import random

WORDS = "river stone cloud market paper window garden signal copper winter bridge lantern orchard harbor".split()
DOCS = "doc_id long, text string, print string, row string, score string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly", "er", "ing"]) for _ in range(n))


def documents(spark, texts):
    """Texts as a documents table with extra columns whose names operators might use themselves."""
    rows = [(i, text, "print", "row", "score") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "é ü 中文 \U0001f600", "a" * 3000, prose(1, 20_000), "same text", "same text"]
