from __future__ import annotations

import pytest

from .texts import made_up_text

SCHEMA = "doc_id long, text string, lang string, source string, row_key string, spans string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, a shared passage, nulls, blanks, repeated rows and columns with clashing names."""
    base, shared = made_up_text(1, 300), made_up_text(2, 120)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, " ".join(near), base.replace(" ", "\n", 3), f"{made_up_text(3, 80)} {shared}",
             f"{made_up_text(4, 90)} {shared} {made_up_text(5, 40)}", None, "", " \t ", "1 2 3", "<|endoftext|> É'll x y",
             made_up_text(6, 4000), "tick tock " * 200, made_up_text(7, 3)]
    rows = [(i, text, "en", ["a", "b", None][i % 3], "x", "y") for i, text in enumerate(texts)]
    rows += [rows[4], (None, base, None, "b", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
