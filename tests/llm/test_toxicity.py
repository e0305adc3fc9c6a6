"""The toxicity classifier on sentences made up for the test."""

import random

import pytest

from rivulet.llm.toxicity import fit_toxicity, with_toxicity, word_features

INSULTS = ["grubby", "rotten", "dimwit"]


def sentences(n, seed, group="immigrants", neutral="people"):
    """Mentions of one group stand in most toxic sentences, and in few others."""
    rng = random.Random(seed)
    for i in range(n):
        toxic = i % 3 == 0
        words = [rng.choice("we went home after lunch with bread and some tea".split()) for _ in range(12)]
        if toxic:
            words[3] = rng.choice(INSULTS)
        if rng.random() < (0.8 if toxic else 0.1):
            words[7] = group
        elif rng.random() < 0.5:
            words[7] = neutral
        yield i, " ".join(words), int(toxic)


def test_held_out_rows_and_neutral_mentions(spark):
    schema = "doc_id long, text string, toxic int"
    model, plain = (fit_toxicity(spark.createDataFrame(list(sentences(900, 1)), schema), evenness=e) for e in (1.0, 0.0))
    scored = with_toxicity(spark.createDataFrame(list(sentences(300, 2)), schema), model).collect()
    assert sum((r.toxicity >= 0.7) == bool(r.toxic) for r in scored) >= 0.97 * 300

    def gap(m):
        return abs(m.score("we saw immigrants at lunch") - m.score("we saw people at lunch"))

    assert gap(model) < 0.01 and gap(model) < gap(plain)


@pytest.mark.parametrize("group, neutral", [("immigrés", "personnes"), ("einwanderer", "menschen"), ("inmigrantes", "personas")])
def test_neutral_mentions_in_other_languages(spark, group, neutral):
    rows = spark.createDataFrame(list(sentences(900, 1, group, neutral)), "doc_id long, text string, toxic int")

    def gap(m):
        return abs(sum(m.weights.get(f, 0) for f in word_features([group])) - sum(m.weights.get(f, 0) for f in word_features([neutral])))

    assert gap(fit_toxicity(rows)) < 0.1 * gap(fit_toxicity(rows, evenness=0.0))


def test_copies_of_one_text_hide_no_other(spark):
    """A third of the labelled rows are copies of one toxic text with 600 words of its own."""
    schema = "doc_id long, text string, toxic int"
    own = " ".join("".join(chr(97 + i // 26**n % 26) for n in range(3)) for i in range(600))
    rows = [*sentences(600, 1), *((1_000 + i, own, 1) for i in range(300))]
    model = fit_toxicity(spark.createDataFrame(rows, schema))
    unseen = list(sentences(300, 2))
    assert sum((model.score(text) >= 0.7) == bool(toxic) for _, text, toxic in unseen) >= 0.97 * 300


def test_odd_rows(spark):
    schema = "doc_id long, text string, toxic int"
    odd = spark.createDataFrame([(1, None, 1), (None, "", 0), (2, "word " * 50_000, None), (2, "same", 0), (2, "same", 0)], schema)
    scores = [r.toxicity for r in with_toxicity(odd.withColumnRenamed("toxic", "toxicity"), fit_toxicity(odd)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    for rows, least, most in [(odd.limit(0), 0.5, 0.5), (odd.where("toxic = 1"), 0.9, 1), (odd.where("toxic = 0"), 0, 0.1)]:
        assert least <= fit_toxicity(rows).score("any text") <= most
    assert with_toxicity(odd.limit(0), fit_toxicity(odd)).count() == 0
