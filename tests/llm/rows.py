"""Small tables with odd rows, shared by the tests of the training-data operators."""

PROSE = ("the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak "
         "tree near the quiet river bank")
ODD = [(1, PROSE), (2, None), (3, ""), (4, "   \n\t "), (5, "x"), (6, PROSE), (6, PROSE), (None, PROSE),
       (7, "word " * 30_000), (8, "é ß 漢字 \U0001f600 " * 5)]


def documents(spark, rows=None):
    """Documents with an id, a text and columns whose names operators might use themselves."""
    rows = ODD if rows is None else rows
    full = [(i, t, "en", "src", len(t or ""), 1, "x", 2) for i, t in rows]
    return spark.createDataFrame(
        full, "doc_id long, text string, lang string, source string, n_chars long, "
              "fingerprint long, spans string, row_id int")
