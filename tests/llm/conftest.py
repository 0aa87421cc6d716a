import pytest
from pyspark.sql import SparkSession

from relayflow.session import work_dir


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark: SparkSession):
    work_dir(spark)


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, digest string, size long, node long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents with odd columns beside the usual ones; their names also occur inside the operators."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 7, 8) for i, t, s in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Made-up rows: nulls, empty and blank texts, repeated rows and ids, one very long text."""
    long = " ".join(f"w{i % 977}x{i % 13}" for i in range(30_000))
    return documents([
        (1, "The cat sat on the mat today", "a"), (1, "The cat sat on the mat today", "a"), (2, "the  CAT sat on the mat today", "a"),
        (3, None, None), (4, "", "b"), (5, " \n ", "b"), (None, "nobody owns this text at all", None), (None, None, None),
        (6, "a" * 5000, "b"), (7, long, "c"), (8, long + " end", "c"), (9, "thecatsatonthemattoday", "é"), (10, "ß Ünï <|endoftext|> ퟿ 漢字", "é"),
    ])
