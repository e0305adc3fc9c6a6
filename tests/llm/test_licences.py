"""Licence notices in texts made for the test."""

import random

from rivulet.llm.licences import LicenceMatcher, all_templates, bigrams, dice, with_licences


def test_dice():
    assert dice(bigrams("a b c"), bigrams("A, b c!")) == 1
    assert dice(bigrams("a b c"), bigrams("a b d")) == 0.5
    assert dice(bigrams(""), bigrams("a")) == 0


def test_notices(spark):
    long_one = "Licensed under the Apache License, Version 2.0 (the License);\nyou may not use this file except\nin compliance with the License."
    texts = [None, "", "nothing here", "x\nReleased under the MIT licence.\ny", f"intro\n{long_one}\nrest", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
             "The license under which we sail is a story of the public and of version three of the captain."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, licences string")
    got = {r.doc_id: [(x.licence, x.first_line, x.last_line) for x in r.licences] for r in with_licences(docs).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [("MIT", 1, 1)], 4: [("Apache-2.0", 1, 3)], 5: [("CC-BY-NC-4.0", 0, 0), ("CC-BY-4.0", 1, 1)], 6: []}
    assert with_licences(docs.limit(0)).count() == 0


def test_notices_within_lines():
    find = LicenceMatcher().find
    assert [x[0] for x in find("Copyright 2024 Example Inc. Licensed under the MIT License.")] == ["MIT"]
    filler = "some words about the weather and the sea " * 40
    long_line = f"{filler}Released under the MIT License. {filler}Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0. {filler}"
    assert find(f"first\n{long_line}\nlast") == [("MIT", 1.0, 1, 1), ("CC-BY-SA-4.0", 1.0, 1, 1), ("CC-BY-4.0", 1.0, 1, 1)]
    assert len(find("Released under the MIT License. " * 500)) == 500


def test_licence_texts_and_headers():
    find = LicenceMatcher().find
    for name, wordings in all_templates().items():
        for wording in wordings:
            assert [x[0] for x in find(f"Copyright 2024 Example Inc.\n\n{wording}\n\nint main() {{ return 0; }}")] == [name], wording[:200]
    header = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version."""
    assert find(header) == [("GPL-3.0-or-later", 1.0, 0, 3)]


def test_size_bounds_lose_nothing():
    matcher = LicenceMatcher()
    for name, template in matcher._templates:
        words = template
        assert matcher._best(words)[0] == 1, name


def test_every_similar_window_is_found():
    templates = {"A": ("a b c d e",), "B": ("c d e f g h i",), "C": ("a b a c a b d",)}
    sets = [bigrams(t) for wordings in templates.values() for t in wordings]
    find = LicenceMatcher(templates).find
    rng = random.Random(3)
    for _ in range(300):
        words = []
        while len(words) < 40:
            words += rng.choice([["x"], ["y", "a"], *(w.split() for (w,) in templates.values()), rng.choices("abcdefghi", k=3)])
        found = find("\n".join(words))
        # Each word is a line of its own, so lines are places of words.
        taken = [(first, last) for _, _, first, last in found]
        assert all(a[1] < b[0] for a, b in zip(taken, taken[1:]))
        for name, similarity, first, last in found:
            assert similarity == max(dice(bigrams(" ".join(words[first : last + 1])), t) for t in sets) >= 0.8
        for first in range(len(words)):
            for last in range(first + 1, len(words)):
                if max(dice(bigrams(" ".join(words[first : last + 1])), t) for t in sets) >= 0.8:
                    assert any(first <= b and a <= last for a, b in taken), (words, first, last)


def test_window_at_the_size_bound():
    # Six bigrams, four of them those of the template: exactly 0.8.
    assert [x[:2] for x in LicenceMatcher({"A": ("a b c d e",)}).find("a b x b c d e")] == [("A", 0.8)]
