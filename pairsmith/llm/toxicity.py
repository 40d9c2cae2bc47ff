"""Toxicity of documents from the abusive words they use, misspelled ones included, and how they use them.

The lexicon is learned from labelled documents: words, and stems shared by many
words, that are common in toxic documents and rare elsewhere. Longer words also
match with one edit. Each mention is weighed by its context: quotation marks and
words that report speech lower it, address and further abuse nearby raise it.
A logistic regression turns the mentions of a document into its score.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.llm import logistic
from pairsmith.llm.lexicon import Lexicon, Term

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6, 7)
NEAR = 6
REPORTING = {"said", "says", "called", "quoted", "quote", "wrote", "word", "term", "slur", "insult", "reported", "according"}
ADDRESS = {"you", "your", "youre", "yourself", "u", "ur"}
#: What a misspelled and a quoted mention count for, next to a plain one.
MISSPELLED, QUOTED = 0.7, 0.2
#: Quotation marks; by what is beside them, some can only end a quote (as an inch sign) and some only begin one.
QUOTES = re.compile(r"(?P<ends>(?<=\S)[\"“”„«»](?!\w))|(?P<begins>(?<!\S)[\"“”„«»](?=\w))|[\"“”„«»]")


def learn_terms(labelled: DataFrame, min_documents: int = 5, min_odds: float = 20.0, min_forms: int = 5) -> list[Term]:
    """Words and stems of the documents labelled 1 that are rare in those labelled 0.

    ``labelled`` has ``text`` and ``label``. A term needs ``min_documents``
    toxic documents and ``min_odds`` times the share of toxic documents that
    it has of others. A stem needs ``min_forms`` different words. A longer word
    may be misspelled unless words as close to it are common in other documents.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)")))
    rows = labelled.select("label", F.monotonically_increasing_id().alias("doc"), F.explode(words).alias("word"))
    long_enough = F.filter(F.array(*map(F.lit, STEMS)), lambda n: n < F.length("word"))
    forms = F.transform(long_enough, lambda n: F.struct(F.substring(F.col("word"), F.lit(1), n).alias("term"), F.lit(True).alias("stem")))
    whole = F.array(F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")))
    units = rows.select("label", "doc", "word", F.inline(F.concat(whole, forms))).filter(F.length("term") > 2)
    toxic = units.filter("label = 1").groupBy("term", "stem").agg(F.countDistinct("doc").alias("toxic"), F.countDistinct("word").alias("forms"))
    toxic = toxic.filter((F.col("toxic") >= min_documents) & (~F.col("stem") | (F.col("forms") >= min_forms)))
    found = {(r["term"], r["stem"]): r["toxic"] for r in toxic.collect()}
    others = units.filter("label = 0").join(F.broadcast(toxic.select("term", "stem")), ["term", "stem"])
    clean = {(r["term"], r["stem"]): r["n"] for r in others.groupBy("term", "stem").agg(F.countDistinct("doc").alias("n")).collect()}
    total = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}

    terms: dict[str, Term] = {}
    for (text, stem), n in sorted(found.items(), key=lambda item: (len(item[0][0]), item[0])):
        odds = (n / total[1]) / ((clean.get((text, stem), 0) + 0.5) / (total.get(0, 0) + 1))
        if odds >= min_odds and not any(text[:k] in terms and terms[text[:k]].stem for k in STEMS):
            terms[text] = Term(text, float(np.log(odds)), stem, int(not stem and len(text) >= 5))
    most = {t.text: found[t.text, t.stem] / total[1] / min_odds * total.get(0, 0) for t in terms.values()}
    near = _near_misses(labelled.filter("label = 0"), list(terms.values()))
    return [replace(t, edits=0) if near.get(t.text, 0) > most[t.text] else t for t in terms.values()]


def _near_misses(clean: DataFrame, terms: list[Term]) -> dict[str, int]:
    """In how many ``clean`` documents other words come within the allowed edits of each term."""

    @F.arrow_udf("array<string>")
    def misspelled(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for batch in texts:
            words = (set(WORD.findall(t.as_py().lower())) for t in batch)
            yield pa.array([[*{m[0].text for w in ws if (m := lexicon[w]) and m[1]}] for ws in words], pa.list_(pa.string()))

    hits = clean.select(F.explode(misspelled("text")).alias("term")).groupBy("term").count()
    return {r["term"]: r["count"] for r in hits.collect()}


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """What the mentions of a text add up to, in all and for its length."""
    low = (text or "").lower()
    words = WORD.findall(low)
    hits = {word: found for word in set(words) if (found := lexicon[word])}
    if not hits:
        return [0.0, 0.0]
    places = [i for i, word in enumerate(words) if word in hits]
    starts = [m.start() for m in WORD.finditer(low)]
    marks = list(QUOTES.finditer(low))
    quotes = [m.start() for m in marks]
    breaks = [-1, *(m.start() for m in re.finditer("\n", low)), len(low)] if marks else []
    total = 0.0
    for n, i in enumerate(places):
        term, edits = hits[words[i]]
        near = set(words[max(0, i - NEAR) : i + NEAR + 1])
        after = bisect(quotes, starts[i])
        quoted = 0 < after < len(quotes) and not marks[after - 1]["ends"] and not marks[after]["begins"]
        if quoted:  # both marks must be in the mention's line or near it
            line = bisect(breaks, starts[i])
            first = min(breaks[line - 1], starts[max(0, i - NEAR)] - 1)
            last = max(breaks[line], starts[i + NEAR + 1] if i + NEAR + 1 < len(starts) else len(low))
            quoted = first <= quotes[after - 1] and quotes[after] <= last
        beside = (n > 0 and i - places[n - 1] <= NEAR) or (n + 1 < len(places) and places[n + 1] - i <= NEAR)
        score = term.weight * (1 + 0.5 * beside + 0.5 * bool(near & ADDRESS))
        total += score * (MISSPELLED if edits else 1) * (QUOTED if quoted or near & REPORTING else 1)
    return [np.log1p(total), total / np.sqrt(len(words))]


class Model:
    """A learned lexicon and the weights of the document features."""

    def __init__(self, terms: list[Term], weights: np.ndarray):
        self.terms, self.weights = terms, weights

    def score(self, text: Column) -> Column:
        """The chance, 0 to 1, that ``text`` is toxic; null and empty texts get that of a text without mentions."""
        terms, weights = self.terms, self.weights

        @F.arrow_udf("double")
        def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(terms)
            for batch in texts:
                found = np.array([features(t.as_py(), lexicon) for t in batch]).reshape(-1, 2)
                yield pa.array(logistic.sigmoid(logistic.logit(found, weights)))

        return scores(text)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 10_000) -> Model:
    """Learn from up to ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 not); null ids and
    labels are left out. One half of the rows gives the lexicon, the other the
    feature weights. Without toxic rows every text scores the same.
    """
    chosen = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("mixed"))
    chosen = chosen.orderBy("mixed", "label").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    first_half = F.col("mixed") % 2 == 0
    terms = learn_terms(rows.filter(first_half).select("text", "label"))

    @F.arrow_udf("array<double>")
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for batch in texts:
            yield pa.array([features(t.as_py(), lexicon) for t in batch], pa.list_(pa.float64()))

    sample = rows.filter(~first_half).select(measured("text").alias("x"), "label").collect()
    x, y = np.array([r["x"] for r in sample]).reshape(-1, 2), np.array([r["label"] for r in sample], float)
    return Model(terms, logistic.fit(x, y, ridge=0.1))
