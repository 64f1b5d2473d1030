"""Benchmark items with substituted words and nothing else of the item around."""

import itertools

import pyarrow as pa
import pytest

from alpenglow.llm import decontamination
from alpenglow.llm.words import blocks, words


@pytest.mark.parametrize("length", range(12, 21))
def test_every_substitution_of_a_fifth_is_found(length):
    item = [f"w{i}" for i in range(length)]
    texts = [" ".join("new" if i in changed else w for i, w in enumerate(item))
             for changed in itertools.combinations(range(length), length // 5)]
    found = words(next(blocks(pa.array(texts))))
    index = decontamination.SeedIndex([" ".join(item)])
    assert len(decontamination.matched_items(index, found.hash, found.count)) == len(texts)
