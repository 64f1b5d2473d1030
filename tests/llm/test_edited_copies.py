"""Many edited copies of one text, most of them too far apart to be linked; all made up for the test."""

import random
from itertools import combinations

from alpenglow.llm import similarity_join


def test_distant_copies_are_not_compared_in_full(table, monkeypatch):
    draw = random.Random(5)
    text = [f"w{i}" for i in range(150)]
    rows = []
    for doc_id in range(160):
        words = list(text)
        for place in draw.sample(range(150), 1 if doc_id % 8 == 0 else 3 + doc_id % 2):
            words[place] = f"x{draw.random()}"
        rows.append((doc_id, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(147)} for i, t in rows}
    component = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for a, b in links:
        low, high = sorted((component[a], component[b]))
        component = {i: low if c == high else c for i, c in component.items()}

    compared, compare = [], similarity_join.similar_pairs

    def counted(docs, pairs, *rest):
        compared.append(pairs.count())
        return compare(docs, pairs, *rest)

    monkeypatch.setattr(similarity_join, "similar_pairs", counted)
    found = similarity_join.similarity_components(table(rows), 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    assert 1 < len(set(component.values())) < len(rows)
    assert sum(compared) < 3 * len(rows), compared
