"""Messages between the words of one document, and odd numbers, without Spark."""

import numpy as np
import pytest

from stormline.llm.personal_data import FIELDS, LABELS, _tokens, added_spans, pattern_spans


def test_a_known_number_labels_all_its_repeats():
    # The numbers are made up for the test.
    text = "+10175557713" + " or 5557713" * 40
    row = dict(zip(FIELDS, _tokens(text, pattern_spans(text)), strict=True))
    agree = np.where(np.eye(len(LABELS)) > 0, 2.0, -2.0)
    unary = {s: np.log(np.array([0.5, 0.1, 0.1, 0.1, 0.2])) for s in row["shapes"]}
    found = added_spans(row, unary, np.zeros_like(agree), agree)
    assert len(found) == 40 and all(kind == 3 for kind, _, _ in found)


@pytest.mark.parametrize(("text", "n"), [("1.2.3." + "0" * 5000, 1), ("1.2.3." + "0" * 5000 + "256", 0), ("0.0.0.0", 1), ("1.2.3." + "9" * 5000, 0)])
def test_addresses_with_long_parts(text, n):
    assert len(pattern_spans(text)) == n
