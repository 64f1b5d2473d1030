"""A footer behind a different text in very many documents; all texts are made up for the test."""

import random

from alpenglow.llm import byte_spans


def test_no_group_grows_with_a_crowded_footer(table, monkeypatch):
    draw = random.Random(21)
    footer = "".join(draw.choices("abcdefgh ", k=150))
    texts = ["".join(draw.choices("ijklmnop ", k=119)) + chr(256 + i) + footer for i in range(60)]
    monkeypatch.setattr(byte_spans, "CROWD", 5)
    sizes = table([]).sparkSession.sparkContext.accumulator(0)
    merge = byte_spans.later_repeats

    def counted(group):
        sizes.add(len(group))
        return merge(group)

    monkeypatch.setattr(byte_spans, "later_repeats", counted)
    found = {r["doc_id"]: bytes(r["kept"]).decode()
             for r in byte_spans.remove_repeated_bytes(table(list(enumerate(texts)))).collect()}
    assert found == {i: t if i == 0 else t[:120] for i, t in enumerate(texts)}
    assert sizes.value < 60
