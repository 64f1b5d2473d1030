"""Repeated passages up to their edges; all texts are made up for the tests."""

from alpenglow.llm import sentence_spans


def sentence(name, n):
    return " ".join(f"{name}{i}" for i in range(n)) + "."


def test_long_sentences_and_short_last_ones_go(table):
    passage = f"{sentence('a', 12)} {sentence('b', 12)} {sentence('c', 3)}"
    alone = sentence("d", 60)
    rows = [(1, f"{passage} {sentence('e', 20)}"), (2, f"{passage} {sentence('f', 20)}"),
            (3, alone), (4, alone), (5, f"{sentence('g', 5)} {alone} {sentence('h', 5)}")]
    found = {r["doc_id"]: r["text"] for r in
             sentence_spans.remove_repeated_sentences(table(rows)).collect()}
    assert found == {1: rows[0][1], 2: sentence("f", 20), 3: alone, 4: "",
                     5: f"{sentence('g', 5)} {sentence('h', 5)}"}
