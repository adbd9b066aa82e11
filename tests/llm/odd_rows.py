"""Small made-up documents with the shapes that operators must survive."""


ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Hello world, it's  TWO  spaces\n\n\nand lines ", "tab\tand no-break   space",
    "　wide  em  \x1c control\x85next", "ΑΣ ΣΑΣ İstanbul été naïve", "<|endoftext|> x<|endoftext|>y <|startoftext|>",
    "日本語のテキスト 12345 ½ ²", "emoji 👩‍👩‍👧 zero\x00byte", "don't WE'LL I'M 'S", "word " * 3000, "x" * 20000,
]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept int"


def odd_documents(spark):
    """Every odd text, one of them twice under one id, with extra columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", None, "clash", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
