"""Small rows for the tests of the text operators. All texts are made up."""

from pyspark.sql import types as T

TEXTS = [
    (1, "the cat sat on the mat and looked at the big dog"),
    (2, "the cat  sat on the\nmat and looked at the big dog"),
    (3, None),
    (4, ""),
    (5, " \t\n "),
    (6, "one"),
    (7, "one two"),
    (8, "The Cat sat on the mat and looked at the big dog"),
    (9, "x" * 3000),
    (10, "word " * 5000),
    (11, "tab\tand  two spaces  at the end  "),
    (12, "▁ é 日本 😀 \x00 ﬁ &amp; <s> </s>"),
    (12, "▁ é 日本 😀 \x00 ﬁ &amp; <s> </s>"),
    (None, "no id here"),
    (14, "the cat sat on the mat and looked at the big dog"),
]

# Columns whose names the operators use for themselves.
CLASHING = ["digest", "run", "ids", "fingerprint", "component_id", "keep_id", "word", "path"]


def documents(spark, rows=TEXTS):
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in CLASHING]
    )
    return spark.createDataFrame([(*row, *([None] * len(CLASHING))) for row in rows], schema)
