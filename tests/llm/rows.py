"""Small made-up documents with nulls, repeats, ties, odd spaces and a long text."""

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ENGLISH = "the quick brown fox and the lazy dog went to the river for a walk with all of the other animals in the morning sun"
GERMAN = "der schnelle braune fuchs und der faule hund gingen mit den anderen tieren in der morgensonne an dem fluss entlang"
ROWS = [
    (1, None, None, None, "x"),
    (2, "", "en", "a", "x"),
    (3, " \t\n ", "en", "a", "x"),
    (4, ENGLISH, "en", "a", None),
    (5, ENGLISH, "en", "b", "x"),
    (6, GERMAN, "de", "b", "x"),
    (7, f"{ENGLISH}\n{GERMAN}", None, "b", "x"),
    (8, "12 345 ... !!", "de", None, "x"),
    (9, " ".join(f"{ENGLISH} {k}" for k in range(900)), "en", "a", "x"),
    (10, "Ünïcode wörter 日本語 🙂\x00 ▁ tail", "fr", "c", "x"),
    (10, "Ünïcode wörter 日本語 🙂\x00 ▁ tail", "fr", "c", "x"),
]


def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
