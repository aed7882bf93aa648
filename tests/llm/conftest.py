import pytest

from tests.conftest import spark

__all__ = ["spark"]

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int) -> str:
    return " ".join(f"w{seed}x{i * i % 97} the" for i in range(n // 2)) + "."


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: copies, near copies, shared lines, and odd rows (null, empty, blank, repeated, long)."""
    article = "\n".join(_prose(k, 40) for k in range(4))
    texts = [
        article, article, article.replace("w1x1 ", "changed "), "A  Shared line of text\nown line one", "other\n a shared LINE of text\t",
        None, "", " \t\n ", "short", "ÄÖ ää shared ünïcode line\nx", "ää ÄÖ\nÄÖ ää shared ünïcode line", _prose(9, 30_000), _prose(3, 60) + "\n" + _prose(2, 40),
        "no no no no no no no no no no no no", " nbsp word \x0b vertical",
    ]
    rows = [(i, t, "en", None if i % 4 == 3 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    rows += [(20, "row that comes twice, word for word", "en", "s1", 35)] * 2 + [(None, "a document without an id", None, "s0", None)]
    return spark.createDataFrame(rows, DOC_COLUMNS).repartition(3)
