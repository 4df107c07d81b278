"""Repeated passages stay in their first place only; the rest of each text is untouched."""

from __future__ import annotations

from bourse.llm.sentences import drop_repeated_passages, runs, sentences


def prose(name: str, count: int, words: int = 9) -> str:
    return " ".join(" ".join(f"{name}{i}w{j}" for j in range(words)) + "." for i in range(count))


def test_sentences_join_to_the_text():
    for text in ("", "a", "One. Two!  Three?\n\nFour. ", "\n\n", "no end\nx.y z. "):
        assert b"".join(sentences(text.encode())).decode() == text


def test_runs_have_enough_words():
    text = prose("a", 12, 7).encode()
    size = [len(s.split()) for s in sentences(text)]
    assert {i for a, b, _ in runs(text) for i in range(a, b + 1)} == set(range(12))
    assert all(25 <= sum(size[a:b + 1]) < 25 + 7 for a, b, _ in runs(text))


def test_only_the_first_place_keeps_a_passage(spark):
    passage, short = prose("p", 6), "All rights reserved."
    rows = [(3, f"{prose('x', 3)}\n{passage}\n{short}", "k"), (1, f"{prose('y', 4)}\n{passage}\n{prose('z', 2)}", "k"),
            (2, f"{passage}", "k"), (None, f"{passage}\nEnd.", "k"), (5, None, "k"), (6, "", "k"), (7, short, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    got = {r["doc_id"]: (r["text"], r["removed_"]) for r in drop_repeated_passages(docs).collect()}
    assert got == {3: (f"{prose('x', 3)}\n{short}", 6), 1: (rows[1][1], 0), 2: ("", 6), None: ("End.", 6), 5: (None, 0),
                   6: ("", 0), 7: (short, 0)}
    assert drop_repeated_passages(docs.limit(0)).count() == 0
