import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank int, kept string, row string, hash string"


@pytest.fixture()
def odd_docs(spark):
    """Made-up documents with NULLs, empty and long texts, ties, repeated rows, and columns named like the operators' own."""
    line = "the quick brown fox jumps over the lazy dog and runs away from every one of them"
    long = "\n".join(f"line {i} {line} {i * 7}" for i in range(3000))
    texts = [None, "", " \t\n", "one", f"{line}\nsecond line here\nthird line here", f"{line}\nsecond line here\nthird line here\nmore", long, long, "x" * 70_000, "Grüße ▁ 𓀀\x00 ß z"]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None, i, "k", None, "h") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
