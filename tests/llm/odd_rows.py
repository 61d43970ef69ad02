"""Documents made up for the tests: null, empty, very long and repeated texts, and columns whose names clash."""

LONG = "alpha beta gamma delta " * 4000
ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "One text. Seen twice!"), (5, "One text. Seen twice!"), (6, LONG), (None, "no id 😀 é"), (8, "x")]


def documents(spark, rows=ROWS):
    """Besides id and text, columns named like those that operators add."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr("*", "'en' AS lang", "1L AS ids", "2 AS features", "3 AS bits", "4 AS row", "5 AS known", "6 AS toxicity")
