"""Small made-up documents with the oddities that every corpus operation must bear."""

SCHEMA = "doc_id long, text string, lang string, score double, block string, lang_pred string"


def odd_documents(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and columns named like results."""
    texts = [
        None, "", "  \n\t ", "one", "one two", "Ünïcode ẞ 😀 \x00 end", "a  b   c \n\n d ", "word " * 30_000,
        "the same text twice over", "the same text twice over", "<|endoftext|> spelt out", "x" * 20_000,
    ]
    rows = [(i, text, None if i % 3 else "en", 0.5, "b", "l") for i, text in enumerate(texts)]
    rows += [rows[8], (None, "no id at all", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
