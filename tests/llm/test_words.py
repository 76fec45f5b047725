import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import example, given, settings
from hypothesis import strategies as st

from chronomart.llm.words import fold_case
from tests.llm.support import EDGE_CASE_TEXTS


def replace_symbols_with_spaces(text):
    keep_mask = (
        char.isascii() or unicodedata.category(char)[0] in "LNM" for char in text
    )
    return "".join(
        char if keep else " " * len(char.encode())
        for char, keep in zip(text, keep_mask, strict=True)
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text()), st.integers(0, 2))
@example(EDGE_CASE_TEXTS, 0)
@example([], 0)
def test_fold_case_replaces_only_non_ascii_symbols_with_spaces(texts, offset):
    texts = pa.array(texts, pa.string())[offset:]
    folded = fold_case(texts)
    folded.validate(full=True)
    assert folded.to_pylist() == [
        text and replace_symbols_with_spaces(text)
        for text in pc.utf8_lower(texts).to_pylist()
    ]
