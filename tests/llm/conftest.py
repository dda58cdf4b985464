"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

#: Null, empty, blank and repeated texts, a long one, and letters beyond ASCII.
ODD_TEXTS = [None, "", " \n\t ", "word", "Été à la plage", "été à la plage", "x" * 50_000, "one two three four five six seven"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd texts, a repeated row, null ids and a column named like results."""
    rows = [(i, t, None if i % 3 else "s", None, "extra") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "no id", "s", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, lang_pred string")
