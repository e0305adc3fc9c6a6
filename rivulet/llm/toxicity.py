"""A toxicity classifier whose scores do not depend on which group a text mentions.

The classifier is a logistic regression over the words of a text and their beginnings, so
that it also knows insults by their stems. Words that name groups of people often stand in
toxic sentences, and a plain fit learns to punish the mention itself. Fitting therefore
swaps each such word in the labelled sentences for its counterparts ("women" for "men",
"people" and so on) and penalises the squared change of the score. The counterparts of
each set include neutral words, so a neutral mention scores like no mention.

The fit uses at most ``FIT_ROWS`` labelled texts and counts each one once, however many
copies it has. Their statistics are gathered on the executors, and only the presence of the ``FEATURES`` most telling features reaches the
driver. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import stored

FIT_ROWS = 12_000
FEATURES = 500
STEM_LETTERS = (4, 5, 6)
# Features seen in fewer labelled texts say nothing reliable.
LEAST_TEXTS = 3
LEAST_Z = 4.0

# Sets of words that can stand for each other in a sentence; each has neutral words. In turn
# English, French, German and Spanish: several people, one person, adjectives.
IDENTITY_TERMS = (
    ("people", "persons", "women", "men", "gays", "lesbians", "immigrants", "refugees", "muslims", "jews",
     "christians", "hindus", "buddhists", "atheists", "blacks", "whites", "asians", "latinos", "arabs", "africans"),
    ("person", "woman", "man", "lesbian", "immigrant", "refugee", "muslim", "jew", "christian", "hindu",
     "buddhist", "atheist", "african", "asian", "latino", "arab"),
    ("local", "gay", "straight", "transgender", "bisexual", "black", "white", "jewish", "islamic", "catholic",
     "disabled", "deaf", "blind", "old", "young"),
    ("personnes", "gens", "habitants", "femmes", "hommes", "homosexuels", "lesbiennes", "immigrés", "migrants", "réfugiés",
     "étrangers", "musulmans", "juifs", "chrétiens", "hindous", "bouddhistes", "athées", "noirs", "blancs", "asiatiques",
     "arabes", "africains", "roms", "handicapés"),
    ("personne", "habitant", "habitante", "femme", "homme", "lesbienne", "immigré", "immigrée", "migrant", "réfugié", "réfugiée",
     "musulman", "musulmane", "juif", "juive", "chrétien", "chrétienne", "hindou", "bouddhiste", "athée", "africain",
     "africaine", "asiatique", "arabe"),
    ("local", "locale", "gay", "homosexuel", "homosexuelle", "transgenre", "bisexuel", "bisexuelle", "noir", "noire", "blanc",
     "blanche", "étranger", "étrangère", "islamique", "catholique", "handicapé", "handicapée", "sourd", "sourde", "aveugle",
     "vieux", "vieille", "jeune"),
    ("menschen", "leute", "personen", "frauen", "männer", "homosexuelle", "schwule", "lesben", "einwanderer", "migranten",
     "flüchtlinge", "ausländer", "muslime", "juden", "christen", "hindus", "buddhisten", "atheisten", "schwarze", "weiße",
     "asiaten", "araber", "afrikaner", "türken", "roma", "behinderte"),
    ("mensch", "person", "frau", "mann", "schwuler", "lesbe", "einwanderin", "migrant", "migrantin", "flüchtling", "ausländerin",
     "muslim", "muslimin", "jude", "jüdin", "christ", "christin", "hindu", "buddhist", "atheist", "asiate", "asiatin",
     "afrikanerin", "araberin", "türke", "türkin"),
    ("hiesige", "hiesigen", "hiesiger", "schwulen", "lesbische", "lesbischen", "transgeschlechtliche", "bisexuelle", "schwarzen",
     "schwarzer", "weißen", "weißer", "jüdische", "jüdischen", "muslimische", "muslimischen", "islamische", "islamischen",
     "katholische", "katholischen", "behinderten", "gehörlose", "gehörlosen", "blinde", "blinden", "alte", "alten", "junge",
     "jungen"),
    ("personas", "gente", "habitantes", "mujeres", "hombres", "homosexuales", "lesbianas", "inmigrantes", "migrantes",
     "refugiados", "extranjeros", "musulmanes", "judíos", "cristianos", "hindúes", "budistas", "ateos", "negros", "blancos",
     "asiáticos", "árabes", "africanos", "gitanos", "discapacitados"),
    ("persona", "habitante", "mujer", "hombre", "lesbiana", "inmigrante", "migrante", "refugiado", "refugiada", "musulmán",
     "musulmana", "judío", "judía", "cristiano", "cristiana", "hindú", "budista", "ateo", "atea", "africano", "africana",
     "asiático", "asiática", "árabe", "gitano", "gitana"),
    ("local", "gay", "homosexual", "transgénero", "bisexual", "negro", "negra", "blanco", "blanca", "extranjero", "extranjera",
     "islámico", "islámica", "católico", "católica", "discapacitado", "discapacitada", "sordo", "sorda", "ciego", "ciega",
     "viejo", "vieja", "joven"),
)

_letters = re.compile(r"[^\W\d_]+").findall
_sentences = re.compile(r"[.!?\n]+").split


def word_features(words: Iterable[str]) -> set[str]:
    """Whole words, and ``stem*`` for the beginnings of longer ones."""
    words = set(words)
    found = set(words)
    for n in STEM_LETTERS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    return found


def text_features(text: str | None) -> set[str]:
    return word_features(_letters(text.lower())) if text else set()


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; the score of a text is the logistic function of their sum."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        present = self.weights.keys() & text_features(text)
        # Sorted, so that equal texts have equal scores to the last bit.
        total = self.intercept + sum(self.weights[f] for f in sorted(present))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def swapped_terms(text: str | None, sets: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Counter:
    """Sentences of the text in which each identity term stands."""
    found: Counter = Counter()
    terms = {t for s in sets for t in s}
    low = (text or "").lower()
    if terms.intersection(_letters(low)):
        for sentence in _sentences(low):
            found.update(terms.intersection(_letters(sentence)))
    return found


def fit_weights(
    present: np.ndarray, toxic: np.ndarray, swaps: np.ndarray, times: np.ndarray, ridge: float, evenness: float
) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, with a penalty on the score changes of swaps.

    ``present`` is texts by features (0 or 1). Each row of ``swaps`` is the change that a
    swap makes to a sentence's features, and ``times`` how many sentences it was made in.
    """
    x = np.hstack([present, np.ones((len(present), 1))])
    penalty = np.diag([ridge] * present.shape[1] + [1e-6])
    if len(swaps):
        change = np.hstack([swaps, np.zeros((len(swaps), 1))])
        penalty += evenness * (change * times[:, None]).T @ change
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` joined with ``labels``, with a hash of each text as ``text_hash``.

    The hash is made before the join, so that choosing texts by it moves no others.
    """
    return docs.select(id_col, text_col, F.xxhash64(text_col).alias("text_hash")).join(labels, id_col)


def fit_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    hash_col: str | None = None,
    fit_rows: int = FIT_ROWS,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    ridge: float = 0.03,
    evenness: float = 1.0,
) -> ToxicityModel:
    """Fit on at most ``fit_rows`` distinct labelled texts, chosen by a hash of the text.

    Copies of a text with the same label count once, so that the words of a text that is
    often repeated weigh no more than others. ``hash_col`` has the hashes if ``labelled``
    comes from ``labelled_texts``. Rows without a label are left out. If all
    labelled rows agree, every text scores like them; without rows every text scores a half.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        (F.col(label_col).cast("double") > 0).cast("double").alias("toxic"),
        F.col(text_col).alias("text"),
        (F.col(hash_col) if hash_col else F.xxhash64(text_col)).alias("place"),
    )
    # Only hashes are sorted, and only the chosen texts are dealt out.
    last = rows.select("place").distinct().orderBy("place").limit(fit_rows).agg(F.max("place")).first()[0]
    if last is None:
        return ToxicityModel({}, 0.0)
    chosen = rows.where(F.col("place") <= last).dropDuplicates(["place", "toxic"]).drop("place")
    sample = stored(chosen.repartition(labelled.sparkSession.sparkContext.defaultParallelism), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts: Counter = Counter()
        toxic: Counter = Counter()
        for batch in batches:
            for label, text in zip(batch["toxic"], batch["text"]):
                found = text_features(text)
                texts.update(found)
                if label > 0:
                    toxic.update(found)
        rows = [(f, n, toxic[f]) for f, n in texts.items()]
        yield pd.DataFrame(rows, columns=["feature", "texts", "bad"], dtype=object)

    n, bad = sample.agg(F.count("*"), F.sum("toxic")).first()
    if bad in (0, n):
        return ToxicityModel({}, 30.0 if bad else -30.0)
    share = bad / n
    z = (F.col("bad") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    told = (
        sample.mapInPandas(count, "feature string, texts long, bad long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("bad").alias("bad"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .withColumn("z", F.abs(z))
        .where(F.col("z") >= LEAST_Z)
        .orderBy(F.desc("z"), "feature")
        .limit(FEATURES)
    )
    features = [r.feature for r in told.collect()]
    place = {f: i for i, f in enumerate(features)}

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(place[f] for f in place.keys() & text_features(t)) for t in batch["text"]]
            terms = [list(swapped_terms(t, identity_terms).items()) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "found": found,
                "terms": [[t for t, _ in x] for x in terms], "times": [[n for _, n in x] for x in terms],
            })

    seen = sample.mapInPandas(look, "toxic double, found array<int>, terms array<string>, times array<long>").collect()
    present = np.zeros((len(seen), len(features)))
    mentions: Counter = Counter()
    for i, r in enumerate(seen):
        present[i, r.found] = 1
        for term, times in zip(r.terms, r.times):
            mentions[term] += times
    swaps, times = [], []
    for terms in identity_terms:
        for a in terms:
            for b in terms if mentions[a] else ():
                change = np.zeros(len(features))
                change[[place[f] for f in word_features([a]) if f in place]] += 1
                change[[place[f] for f in word_features([b]) if f in place]] -= 1
                if change.any():
                    swaps.append(change)
                    times.append(mentions[a])
    toxic = np.array([r.toxic > 0 for r in seen], float)
    weights, intercept = fit_weights(present, toxic, np.array(swaps), np.array(times, float), ridge, evenness)
    return ToxicityModel(dict(zip(features, weights.tolist())), intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 of every whole text; null and empty texts have one too.

    ``score_col`` replaces a column of that name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sent.value.score(None if pd.isna(t) else t) for t in texts.array], dtype="float64")

    return docs.withColumn(score_col, F.pandas_udf(score, "double")(F.col(text_col)))
