import pytest

from pyspark.sql import types as T

# Names of columns that operators might use themselves; they must come through or do no harm.
EXTRA = ["size", "shard", "quality", "mix", "band", "component_id", "copies", "n"]


@pytest.fixture(scope="session")
def documents(spark):
    """Build ``doc_id, text, lang, source, n_chars`` and clashing extra columns from (doc_id, text[, source])."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                           T.StructField("n_chars", T.LongType()),
                           *[T.StructField(name, T.StringType()) for name in EXTRA]])

    def build(rows):
        return spark.createDataFrame([(r[0], r[1], "en" if r[1] else None, r[2] if len(r) > 2 else None,
                                       len(r[1]) if r[1] else None, *EXTRA) for r in rows], schema)
    return build


# Made-up texts for the tests: NULL, empty, blank, one word, a very long one, and repeated rows.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "lorem ipsum " * 50_000), (6, "twice"), (6, "twice"),
            (None, "no id"), (7, "é ü 漢字 😀")]


@pytest.fixture()
def odd_rows():
    return list(ODD_ROWS)
