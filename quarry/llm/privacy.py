"""Personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Removing these is not
enough where a term nearly always stands next to the same person's data: a reader who meets
the term learns the person.  Corpus counts measure that.  With n(e) texts around an entity e,
n(t) texts with a term t and n(e, t) texts with both, t discloses the share

    PMI(e; t) / IC(e) = log(n(e, t) N / (n(e) n(t))) / log(N / n(e))

of what naming e would tell.  Terms above a threshold are sanitised wherever they occur, unless
chance explains that they share texts with e.

Nearly every rare word of a text shares it with some entity, so more is asked before other texts lose
a word.  Only words used like names, never in lower case and at times with a capital within a sentence,
are removed from texts without the entity.  Everyday words go only if they never occur without it, and
if chance is ruled out for all pairs of terms and entities together.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import SLICE_ROWS, saved, sliced
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: The share a term must disclose, and how probable its texts with the entity may be by chance.
DISCLOSURE, CHANCE = 0.9, 0.01

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
#: A word with a capital that does not start a sentence, in Latin, Greek or Cyrillic letters.
_NAME = re.compile(r"[A-ZÀ-ÖØ-ÞΑ-ΩА-Я](?:(?<=[^\W_] .)|(?<=[^\W_], .))[^\W\d_]*")
_DIGITS = re.compile(r"[^0-9]+")
#: Filter bits that stand for candidate terms; a fixed 2 MB, whatever the corpus.
_FILTER_BITS = 1 << 24
#: Words a task remembers or counts before it starts afresh.
_MEMO_WORDS = 400_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0  # end of the previous match
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and _LOCAL.match(text, start - 1, start):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            after = found.end()
        at = text.find("@", max(at + 1, after))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, kind) of each item, by start and kind; ``kind`` indexes :data:`KINDS`.

    Matches of one kind do not overlap.  IP parts go up to 255, cards have 14 to 19 digits and
    a right check digit, phone numbers 10 to 15 digits.
    """
    if not text:
        return []
    found = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    found += [(*m.span(), 1) for m in _IP.finditer(text)
              if all(len(d := p.lstrip("0")) < 4 and int(d or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], span[2]))


def _entities_and_words(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[str], list[str]]:
    """The different entities of a text, and the different words outside of them."""
    done, outside = 0, []
    for start, end, _ in spans:
        outside.append(text[done:start])
        done = max(done, end)
    words = _WORD.findall("\n".join([*outside, text[done:]]))
    return sorted({text[a:b].lower() for a, b, _ in spans}), sorted({w.lower() for w in words})


def _term_bits(terms: DataFrame) -> np.ndarray | None:
    """Bitmap over hashes of the column ``term``; None if there are no terms."""
    bit = F.pmod(F.crc32("term"), F.lit(_FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    rows = terms.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = np.zeros(_FILTER_BITS // 8, dtype=np.uint8)
    for r in rows:
        bits[(r.part - 1) * 4096:r.part * 4096] = np.frombuffer(r.bits, dtype=np.uint8)
    return bits if rows else None


class _TermFilter:
    """Picks a text's words whose hash is in a bitmap, so that tasks skip nearly all others."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.known = bits, {}

    def __call__(self, words: set[str]) -> list[str]:
        if len(self.known) > _MEMO_WORDS:
            self.known.clear()
        for w in words.difference(self.known):
            h = zlib.crc32(w.encode()) % _FILTER_BITS
            self.known[w] = bool(self.bits[h >> 3] >> (h & 7) & 1)
        return [w for w in words if self.known[w]]


def _text_counts(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Per ``term`` in the bitmap: texts with it, with it in lower case, and with it as a name; tasks count first."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, n, plain, name = _TermFilter(shared.value), Counter(), Counter(), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(n.keys(), pa.string()), *(pa.array([c[t] for t in n], pa.int64()) for c in (n, plain, name))],
                names=["term", "n", "plain", "name"])

        for batch in sliced(batches):
            for text in batch.column(0).to_pylist():
                written = set(_WORD.findall(text or ""))
                found = set(chosen({w.lower() for w in written}))
                n.update(found)
                plain.update(found & written)
                name.update(found.intersection({w.lower() for w in _NAME.findall(text or "")}))
            if len(n) > _MEMO_WORDS:
                yield counted()
                for c in (n, plain, name):
                    c.clear()
        yield counted()

    return texts.select("text").mapInArrow(count, "term string, n long, plain long, name long") \
        .groupBy("term").agg(F.sum("n").alias("n_term"), F.sum("plain").alias("n_plain"), F.sum("name").alias("n_name"))


def _surprise(n: Column, k: Column, rate: Column) -> Column:
    """-log of a bound on the chance that ``k`` or more of ``n`` texts hold what a share ``rate`` of all texts holds.

    Chernoff's bound; it holds for any counts, also for a single text.
    """
    rest = F.when(k < n, (n - k) * F.log((n - k) / (n * (1 - rate)))).otherwise(0.0)
    return F.when(k > n * rate, k * F.log(k / (n * rate)) + rest).otherwise(0.0)


def revealing_terms(docs: DataFrame, disclosure: float = DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of every term in ``docs`` that discloses an entity.

    All words of a text count, wherever they stand.  A term is left alone if it would share as many
    different texts with the entity by chance with a probability above ``chance``; copies of one text
    are one text there, so they prove nothing.  A word that is not used like a name must in addition be
    absent from all texts without the entity, and pass that limit for all pairs of terms and entities
    together.  For the share disclosed, all texts count.  An entity that every text names cannot be
    disclosed.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def with_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [(xxhash.xxh64_intdigest(t) >> 1, *_entities_and_words(t, spans))
                    for t in batch.column(0).to_pylist() if (spans := personal_data(t))]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())))], names=["copy", "entities", "terms"])

    seen = saved(texts.select("text").mapInArrow(with_entities, "copy long, entities array<string>, terms array<string>")
                 .groupBy("copy").agg(F.count("*").alias("n"), F.first("entities").alias("entities"),
                                      F.first("terms").alias("terms")), "with_entities")
    nowhere = spark.createDataFrame([], "doc_id long, start int, end int")
    candidates = _term_bits(seen.select(F.explode("terms").alias("term")))
    if candidates is None:
        return nowhere
    total, different = map(float, texts.agg(F.count("*"), F.count_distinct(F.xxhash64("text"))).first())
    entities = saved(seen.select("n", F.explode("entities").alias("entity")).groupBy("entity")
                     .agg(F.sum("n").alias("n_entity"), F.count("*").alias("entity_texts"))
                     .where(F.col("n_entity") < total), "entities")
    # n(e, t) is at most n(e), so a term in more texts than this discloses too little of any entity
    most = entities.agg(F.max("n_entity")).first()[0] or 0
    rare = saved(_text_counts(texts, candidates).where(
        F.col("n_term") <= 1.001 * most ** disclosure * total ** (1 - disclosure)), "rare_terms")
    pairs = max(1, entities.count() * rare.count())
    together = seen.select("n", "entities", F.explode("terms").alias("term")).join(rare, "term") \
        .select("n", "term", F.struct("n_term", "n_plain", "n_name").alias("use"), F.explode("entities").alias("entity")) \
        .groupBy("entity", "term").agg(F.first("use").alias("use"), F.sum("n").alias("n_both"), F.count("*").alias("both_texts")) \
        .select("entity", "term", "use.*", "n_both", "both_texts")
    told = F.log(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    term_texts = F.col("n_term") - F.col("n_both") + F.col("both_texts")
    surprise = _surprise(term_texts, F.col("both_texts"), F.col("entity_texts") / different)
    only_there = F.col("n_term") == F.col("n_both")
    like_a_name = (F.col("n_plain") == 0) & ((F.col("n_name") > 0) | only_there)
    revealing = saved(together.join(entities, "entity").where(
        (told >= disclosure * F.log(total / F.col("n_entity"))) & (surprise >= -math.log(chance))
        & (like_a_name | only_there & (surprise >= math.log(pairs / chance))))
        .select("term").distinct(), "revealing")
    bits = _term_bits(revealing)
    if bits is None:
        return nowhere
    shared = spark.sparkContext.broadcast(bits)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = _TermFilter(shared.value)
        for batch in sliced(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if wanted := set(chosen({w.lower() for w in set(_WORD.findall(text or ""))})):
                    rows += [(doc_id, w, *m.span()) for m in _WORD.finditer(text) if (w := m[0].lower()) in wanted]
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.string(), pa.int32(), pa.int32()))], names=["doc_id", "term", "start", "end"])

    return texts.mapInArrow(places, "doc_id long, term string, start int, end int") \
        .join(revealing, "term").select("doc_id", "start", "end")


def find_spans(docs: DataFrame, disclosure: float = DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """``doc_id``, ``spans`` (personal data) and ``terms`` (revealing terms), as (start, end, kind).

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.  Positions count
    characters, ends are exclusive.  A null or empty text has no spans.
    """
    kind = "array<struct<start:int,end:int,kind:string>>"

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in personal_data(t)] for t in part],
                            dtype=object)

    terms = revealing_terms(docs, disclosure, chance).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", F.lit("term").alias("kind")))).alias("terms"))
    return docs.select(F.col("doc_id").cast("long"), F.pandas_udf(scan, kind)(F.col("text").cast("string")).alias("spans")) \
        .join(terms, "doc_id", "left").withColumn("terms", F.coalesce("terms", F.array().cast(kind)))


def redacted(docs: DataFrame, disclosure: float = DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """``docs`` with personal data replaced by its kind (``[email]``) and revealing terms by ``[term]``.

    All columns stay; only ``text`` changes, and stays null where it is null.
    """
    def clean(text: str | None, found: list[dict] | None) -> str | None:
        spans = [(a, b, KINDS[k]) for a, b, k in personal_data(text)]
        spans += [(s["start"], s["end"], "term") for s in (found if found is not None else ())]
        done, pieces = 0, []
        for a, b, k in sorted(spans):
            if a >= done:
                pieces += [text[done:a], f"[{k}]"]
            done = max(done, b)
        return "".join([*pieces, text[done:]]) if spans else text

    def replace(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, terms in parts:
            for at in range(0, len(texts), SLICE_ROWS):
                rows = slice(at, at + SLICE_ROWS)
                yield pd.Series(list(map(clean, texts.iloc[rows], terms.iloc[rows])), dtype=object)

    # Few texts hold such terms.  Their places are stored first: Spark then knows how short the list is, and
    # sends it to the texts instead of shuffling the texts.
    places = saved(revealing_terms(docs, disclosure, chance).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("terms")), "places")
    text = F.pandas_udf(replace, "string")(F.col("doc.text").cast("string"), F.col("found.terms")).alias("text")
    return docs.alias("doc").join(places.alias("found"), F.col("doc.doc_id") == F.col("found.doc_id"), "left") \
        .select(*(text if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and list the personal data and revealing terms of every document."""
    found = find_spans(read_table(spark, root, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    everything = F.array_sort(F.concat("spans", "terms"), lambda a, b: F.when(
        (a["start"] != b["start"]), a["start"] - b["start"]).otherwise(F.lit(0)))
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(everything).alias("spans"))
