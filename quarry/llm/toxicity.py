"""Toxicity of texts by a weighted grammar over clauses.

Three transducers work in a row.  The first maps each word to a class: insult, threat,
intent, target, negation, reporting or other, in English, German, French and Spanish.  The second reads a clause's classes and marks
insults that are negated or reported.  The third matches clause patterns: an insult, an
insult aimed at somebody, a threat.  The last two are composed into one table.  A text's
score is a logistic sum over its matched clauses, with weights fitted on labelled texts.

Insults differ by community and language, so labelled texts also extend the list of insult
stems: word beginnings that are more common in a language's toxic texts than in its others, and
practically absent from texts that are not toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import saved
from quarry.sources.tables import read_table

#: Labelled texts used to fit stems and weights, at most about this many.
FIT_DOCUMENTS = 20_000
#: Letters of the longest stem; standard errors that tell a stem's counts from chance.
STEM_LETTERS, SURE = 12, 3.0

INSULTS = ("idiot", "moron", "imbecile", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting",
           "trash", "clown", "retard", "bastard", "asshole", "bitch", "dumbass")
#: Word classes of the grammar: harm, intent, target, target that can only suffer, negation, reporting.
WORDS = {
    "t": ("kill", "hurt", "beat", "stab", "shoot", "burn", "destroy", "strangle",
          "töten", "umbringen", "schlagen", "verprügeln", "erstechen", "erschießen", "verbrennen", "erwürgen",
          "tuer", "frapper", "poignarder", "étrangler", "brûler", "détruire",
          "matar", "golpear", "apuñalar", "quemar", "destruir", "estrangular"),
    "w": ("will", "gonna", "shall", "should", "must", "let",
          "werde", "werden", "wird", "sollte", "muss", "vais", "va", "allons", "vont", "voy", "vamos", "van"),
    "y": ("you", "your", "youre", "u", "him", "her", "them", "they", "he", "she",
          "du", "ihr", "bist", "seid", "tu", "vous", "es", "eres", "usted", "ustedes", "sois"),
    "z": ("dich", "dir", "euch", "te", "toi", "os"),
    "n": ("not", "no", "never", "isnt", "arent", "hardly", "without", "wont",
          "nicht", "kein", "keine", "keinen", "nie", "niemals", "pas", "jamais", "nunca", "jamás"),
    "r": ("said", "says", "called", "calls", "wrote", "quoted", "reported", "alleged", "allegedly",
          "sagte", "sagt", "nannte", "schrieb", "dit", "disait", "appelé", "écrit", "dijo", "dice", "llamó", "escribió"),
}
#: Harm with its target in one word, as Spanish writes it.
WORDS |= {"tz": tuple(w + e for w in WORDS["t"][-6:] for e in ("te", "os"))}
#: Very common words that tell languages apart.
COMMON_WORDS = {"en": "the of and to that is was for with this", "de": "der die und das ist nicht ein mit auf sich",
                "fr": "les des est une que dans pour qui sur pas", "es": "los las que una por con para como del más"}
#: Clause patterns that the grammar reports, with their weights before fitting.
PATTERNS = {"insult": 3.0, "aimed": 4.0, "threat": 4.0, "negated": 1.0, "reported": 1.0}
_BIAS, _MOST = -3.0, 3  # a pattern counts up to three times

_LETTERS = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:]\W*$")


@dataclass
class Transducer:
    """Deterministic: ``arcs[state][symbol]`` is (next state, output); ``*`` is any other symbol."""

    start: str
    arcs: dict[str, dict[str, tuple[str, str]]]

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        arcs = self.arcs[state]
        after, out = arcs.get(symbol) or arcs["*"]
        return after, symbol if out == "*" else out

    def compose(self, other: Transducer, symbols: Iterable[str]) -> Transducer:
        """One transducer that feeds this one's output to ``other``."""
        start = f"{self.start}/{other.start}"
        arcs: dict[str, dict[str, tuple[str, str]]] = {}
        open_ = [(self.start, other.start)]
        while open_:
            a, b = open_.pop()
            if f"{a}/{b}" in arcs:
                continue
            row = arcs[f"{a}/{b}"] = {}
            for s in symbols:
                a2, middle = self.step(a, s)
                b2, out = other.step(b, middle)
                row[s] = (f"{a2}/{b2}", out)
                open_.append((a2, b2))
        return Transducer(start, arcs)


#: Negation reaches three words, reporting the rest of the clause.
SCOPE = Transducer("plain", {
    "plain": {"n": ("no3", ""), "r": ("told", ""), "*": ("plain", "*")},
    "no3": {"i": ("no3", "m"), "t": ("no2", ""), "r": ("told", ""), "|": ("plain", "|"), "*": ("no2", "*")},
    "no2": {"i": ("no2", "m"), "t": ("no1", ""), "r": ("told", ""), "|": ("plain", "|"), "*": ("no1", "*")},
    "no1": {"i": ("no1", "m"), "t": ("plain", ""), "r": ("told", ""), "|": ("plain", "|"), "*": ("plain", "*")},
    "told": {"i": ("told", "q"), "t": ("told", ""), "|": ("plain", "|"), "*": ("told", "*")},
})
_MARKED = {"m": "negated", "q": "reported"}
CLAUSE = Transducer("open", {
    state: {"|": ("open", ""), "y": ("aimed", ""), "z": ("faced", ""), "w": ("meant", ""), "i": (state, "insult"), "*": (state, ""),
            **{s: (state, name) for s, name in _MARKED.items()}, **more}
    for state, more in {
        "open": {},
        "aimed": {"i": ("aimed", "aimed")},
        "faced": {"i": ("faced", "aimed"), "y": ("faced", ""), "w": ("ready", "")},
        "meant": {"t": ("harm", ""), "y": ("ready", ""), "z": ("ready", "")},
        "ready": {"t": ("aimed", "threat"), "y": ("ready", ""), "z": ("ready", ""), "w": ("ready", "")},
        "harm": {"y": ("aimed", "threat"), "z": ("aimed", "threat"), "w": ("harm", "")},
    }.items()})
GRAMMAR = SCOPE.compose(CLAUSE, "itwyznro|")
#: Clauses that count as toxic by themselves, whatever the labelled texts hold.
CLEAR = ("aimed", "threat")


@dataclass
class ToxicityModel:
    """Insult stems and pattern weights; scores texts."""

    stems: frozenset[str] = frozenset(INSULTS)
    weights: dict[str, float] = field(default_factory=lambda: {"bias": _BIAS, **PATTERNS})

    def __post_init__(self) -> None:
        self._lengths = sorted({len(s) for s in self.stems})
        self._classes = {w: c for c, words in WORDS.items() for w in words}
        self._memo: dict[str, str] = {}

    def _symbols(self, word: str) -> str:
        """Class of a word as written, and ``|`` if it ends its clause."""
        found = ""
        for part in _LETTERS.findall(word.replace("'", "")):
            if any(part[:n] in self.stems for n in self._lengths):
                found += "i"
            else:
                found += self._classes.get(part, "")
        return (found or "o") + "|" * bool(_CLAUSE_END.search(word))

    def patterns(self, text: str | None) -> list[int]:
        """How often each clause pattern matches, at most three times each."""
        words = text.lower().split() if text else []
        if len(self._memo) > 400_000:
            self._memo.clear()
        for w in set(words).difference(self._memo):
            self._memo[w] = self._symbols(w)
        counts = Counter()
        for clause in "".join(map(self._memo.__getitem__, words)).split("|"):
            if "i" in clause or "t" in clause:
                state = GRAMMAR.start
                for symbol in clause:
                    state, out = GRAMMAR.arcs[state][symbol]
                    counts[out] += 1
        return [min(_MOST, counts[p]) for p in PATTERNS]

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; for a null or empty text that of no match."""
        total = self.weights["bias"] + sum(self.weights[p] * n for p, n in zip(PATTERNS, self.patterns(text)))
        return float(1 / (1 + np.exp(-total)))

    def column(self, text: str = "text") -> Column:
        """The score of a text column, to select or filter by."""
        model = ToxicityModel(self.stems, self.weights)

        def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in parts:
                yield pd.Series([model.score(t) for t in part], dtype="float64")

        return F.pandas_udf(score, "double")(F.col(text).cast("string"))


def _own_language(text: str = "text") -> Column:
    """The language whose commonest words a text holds most of; its own words alone decide."""
    words = F.split(F.lower(F.col(text)), "[^\\p{L}]+")
    found = [F.struct(F.size(F.array_intersect(words, F.array(*map(F.lit, common.split())))), F.lit(name))
             for name, common in COMMON_WORDS.items()]
    return F.coalesce(F.greatest(*found)["col2"], F.lit("en"))


def _stem_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts of each language each word beginning of 4 letters or more occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic, lang in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(_LETTERS.findall((text or "").lower()))
                counts[toxic].update({(lang, w[:n]) for w in words for n in range(4, min(len(w), STEM_LETTERS) + 1)})
        stems = list(counts[1])  # the others cannot be chosen, but their totals need every partition
        stems += [s for s in counts[0] if s not in counts[1]]
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([s[0] for s in stems], pa.string()), "stem": pa.array([s[1] for s in stems], pa.string()),
            "toxic": pa.array([counts[1][s] for s in stems], pa.int64()),
            "other": pa.array([counts[0][s] for s in stems], pa.int64())})

    return sample.select("text", "toxic", "lang").mapInArrow(count, "lang string, stem string, toxic long, other long") \
        .repartition("stem").groupBy("stem", "lang").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _insult_stems(sample: DataFrame) -> DataFrame:
    """``stem`` and ``toxic``, its number of toxic texts, of the stems that mark toxic texts.

    In some language the smoothed log-odds of a stem must be higher in toxic texts than in the others
    by :data:`SURE` standard errors.  Over all languages, the texts with it that are not toxic must not
    exceed one in 50 toxic ones by more than chance allows, so that a few wrong labels rule nothing out.
    """
    sizes = sample.groupBy("lang").agg(F.sum("toxic").alias("all_toxic"), F.sum(1 - F.col("toxic")).alias("all_other"))
    every = Window.partitionBy("stem")
    counts = _stem_counts(sample).withColumns({"toxic_texts": F.sum("toxic").over(every),
                                               "other_texts": F.sum("other").over(every)})
    allowed = F.col("toxic_texts") / 50
    cells = [F.col("toxic") + 0.5, F.col("all_toxic") - F.col("toxic") + 0.5,
             F.col("other") + 0.5, F.col("all_other") - F.col("other") + 0.5]
    log_odds = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    error = F.sqrt(sum((1 / c for c in cells[1:]), 1 / cells[0]))
    return counts.where((F.col("toxic") > 1) & (F.col("other_texts") <= allowed + SURE * F.sqrt(allowed))) \
        .join(F.broadcast(sizes), "lang").where(log_odds >= SURE * error) \
        .select("stem", F.col("toxic_texts").alias("toxic")).distinct()


def _choose_stems(counts: dict[str, int]) -> set[str]:
    """The shortest stems, each lengthened while that loses no text."""
    longer_by_one: dict[str, list[str]] = {}
    for stem in counts:
        longer_by_one.setdefault(stem[:-1], []).append(stem)
    chosen: set[str] = set()
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        if any(stem[:n] in chosen for n in range(4, len(stem))):
            continue
        while longer := next((s for s in longer_by_one.get(stem, ()) if counts[s] == counts[stem]), None):
            stem = longer
        chosen.add(stem)
    return chosen


def fit(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn insult stems and pattern weights from labelled texts.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` ``doc_id`` and ``toxic``
    (1 or 0, null is ignored).  About ``fit_documents`` labelled texts at most are used, drawn by a hash of
    ``doc_id``; equal texts count once, by the label that most of them have.  A single aimed insult or threat is
    always toxic.  Without labels the model keeps its own insults and weights.
    """
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_documents / max(1, known.count()))
    drawn = known.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 2) < int(share * (1 << 62)))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
                   .groupBy("text").agg(F.round(F.avg("toxic")).cast("int").alias("toxic"))
                   .withColumn("lang", _own_language()), "labelled")
    if sample.where("toxic = 1").isEmpty():
        return ToxicityModel()
    model = ToxicityModel(frozenset(INSULTS) | _choose_stems({r.stem: r.toxic for r in _insult_stems(sample).collect()}))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.patterns(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)],
                                             names=["found", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(match, "found array<int>, toxic int").groupBy("found", "toxic").count().collect()
    x = np.array([[1, *r.found] for r in rows], dtype=float)
    y, n = np.array([r.toxic for r in rows], dtype=float), np.array([r["count"] for r in rows], dtype=float)
    prior = np.array([_BIAS, *PATTERNS.values()])
    w = prior.copy()
    for _ in range(50):  # Newton steps, with a pull towards the prior weights
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        move = np.linalg.solve(curve, x.T @ (n * (y - p)) - (w - prior))
        w += np.clip(move, -2, 2)
    weights = dict(zip(["bias", *PATTERNS], w.tolist()))
    weights |= {p: max(weights[p], 0.1 - weights["bias"]) for p in CLEAR}
    return ToxicityModel(model.stems, weights)


def in_fifth(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that learning leaves out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; labels of a fifth of the documents are held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit(docs, labels.where(~in_fifth()))
    return docs.select("doc_id", in_fifth().alias("held_out"), model.column().alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
