"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and stems of words with
many endings, that hardly occur outside toxic documents. It becomes a trie,
and the trie is intersected with Levenshtein automata, so one walk over the
letters of a word finds every term within its allowed distance. Words around a
hit tell a quotation or a mention from abuse.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhouse.llm.common import ship_by_value, stored, table

ship_by_value(__name__)

#: Labelled documents that the lexicon is learned from at most, drawn by a hash of their ids.
SAMPLE = 20_000
#: Terms must occur in so many toxic texts and have at least this weight.
SUPPORT, LEAST_WEIGHT = 3, 1.5
#: Least log-likelihood ratio (G) of a term between toxic and clean texts; chance reaches it about once in 100,000 words.
SIGNIFICANT = 20
#: Letters of the shortest and the longest word starts that are counted besides whole words.
STARTS = 4, 30
#: The least hash of five words in a row. Near copies mostly share it, and so count as one text.
FAMILY = "array_min(transform(sequence(0, greatest(size(words) - 5, 0)), i -> xxhash64(slice(words, i + 1, 5))))"
#: Clean texts added to those that a term occurs in, so that rare words don't pass for terms.
DOUBT = 3
#: Share of the weight of a language's weakest needed term that its other terms have at least.
AS_STRONG = 0.9
#: Words looked at on either side of a hit.
CONTEXT = 6
#: Words that report or mention speech rather than address someone, and marks that quote.
REPORTING = frozenset("said says wrote called word term quote quoted insult slur sagte schrieb wort zitat begriff dit mot terme citation dijo escribió palabra término cita".split())
QUOTES = "\"'“”„«»‘’"
#: Share of a hit's weight that stays in a quotation or mention, and the weight of a misspelled hit.
QUOTED, MISSPELLED = 0.3, 0.75
REMEMBERED = 300_000
PARTS = re.compile(r"[^\W_][\w@$!]*[^\W_]|[^\W_]+")
#: Log odds against toxicity where no term is found.
PRIOR = 2.2


@dataclass(frozen=True)
class Term:
    """A lexicon entry; a stem stands for all words that start with it.

    ``weight`` is the logarithm of how much more often toxic texts have it. A
    ``crowded`` term has ordinary words one edit away, so only a misspelling
    with a digit or sign in it counts as the term. ``rate`` is how many of the
    different words of clean texts match it, in the language with the most.
    """

    text: str
    weight: float
    stem: bool = False
    crowded: bool = False
    rate: float = 0.0


class Lexicon:
    """The trie of terms, walked with up to one edit; its states are worked out when a word first needs them."""

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, Term] = {}
        for term in terms:
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._with_gaps({(0, 0)})

    def _with_gaps(self, places: set[tuple[int, int]]) -> frozenset:
        """Adds places reached by a letter that the word leaves out."""
        return frozenset(places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        places = set()
        for node, edits in state:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        return self._with_gaps(places)

    def find(self, word: str) -> tuple[Term | None, int]:
        """The heaviest term that ``word`` matches, exactly if possible, and the number of edits between them."""
        state, stems = self.start, {}
        for letter in word:
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                after = self._step(state, letter)
                steps[letter] = after, [(edits, self.ends[n]) for n, edits in after if n in self.ends and self.ends[n].stem]
            state, begun = steps[letter]
            for edits, stem in begun:
                if edits not in stems or stem.weight >= stems[edits].weight:
                    stems[edits] = stem
            if not state:
                break
        ends = [(edits, self.ends[n]) for n, edits in state if n in self.ends]
        ends = [(edits, -term.weight, term) for edits, term in [*ends, *stems.items()] if not edits or len(word) >= 5]
        edits, _, term = min(ends, default=(0, 0, None), key=lambda end: end[:2])
        return term, edits

    def hit(self, word: str) -> tuple[float, Term | None]:
        """What ``word`` weighs, and the term that it stands for."""
        term, edits = self.find(word)
        # Of a stem's word, only the part that stands for the stem can be a misspelling of it.
        if term is None or edits and term.crowded and (word[: len(term.text)] if term.stem else word).isalpha():
            return 0.0, None
        return term.weight * (MISSPELLED if edits else 1.0), term

    def weight(self, word: str) -> float:
        return self.hit(word)[0]


def significance(toxic: int, clean: int, toxic_texts: int, clean_texts: int) -> float:
    """Log-likelihood ratio (G) of a word's uses in toxic and clean texts against an even spread."""
    spread = (toxic + clean) / (toxic_texts + clean_texts)
    return 2 * sum(n * math.log(n / (spread * texts)) for n, texts in ((toxic, toxic_texts), (clean, clean_texts)) if n)


def needed(counts: dict[str, Row], holders: dict[str, set[int]]) -> list[str]:
    """Terms that set toxic texts apart even among those without any stronger term, the most significant first.

    ``counts`` has each term's uses, and ``holders`` the toxic texts that it is in.
    """
    left, chosen = {text: set(texts) for text, texts in holders.items()}, []

    def strength(text: str) -> float:
        about = counts[text]
        toxic = min(len(left[text]), about.toxic_texts)
        more_often = toxic * about.clean_texts > about.clean * about.toxic_texts
        return significance(toxic, about.clean, about.toxic_texts, about.clean_texts) if toxic >= SUPPORT and more_often else 0.0

    while left:
        strengths = {text: strength(text) for text in left}
        best = max(strengths, key=lambda text: (strengths[text], text))
        if strengths[best] < SIGNIFICANT:
            break
        chosen.append(best)
        explained = left.pop(best)
        # Strength only falls as texts are explained, so a term that is too weak now is out.
        left = {text: texts - explained for text, texts in left.items() if strengths[text] >= SIGNIFICANT}
    return chosen


def learned_terms(labelled: DataFrame) -> list[Term]:
    """Terms from rows with ``text``, ``lang`` and ``toxic`` (0 or 1), the most frequent first.

    Every word and every start of one, from four letters on, counts once for
    each toxic document; of very long words, only the first 30 starts and the
    whole. A start that occurs in toxic texts of a language significantly
    more often than in its clean ones is a term, however few of all toxic texts
    are in that language. Where one word makes up its use, the word is the
    term, else the longest start that keeps nearly all of it. What merely
    occurs beside stronger terms, as the words of a text with many near copies
    do, is no term: each must be about as strong as those that are ``needed``.
    """
    texts = labelled.select("toxic", F.coalesce("lang", F.lit("")).alias("lang"), F.split(F.lower("text"), r"[^\p{L}]+").alias("words")).select(
        "toxic", "lang", F.array_distinct("words").alias("words"), F.expr(FAMILY).alias("text_no"))
    words = texts.select("toxic", "lang", "text_no", F.explode("words").alias("word")).where("word <> ''")
    lengths = F.expr("explode(array_distinct(array_append(filter(sequence({}, {}), n -> n < length(word)), length(word)))) as n".format(*STARTS))
    start = F.expr("left(word, n)").alias("start")
    whole = F.when(F.length("word") == F.col("n"), F.col("text_no"))
    in_toxic = words.where("toxic = 1").select("*", lengths).groupBy("lang", start).agg(
        F.countDistinct("text_no").alias("toxic"), F.countDistinct(whole).alias("whole"))
    totals = F.broadcast(texts.groupBy("lang").agg(
        *[F.countDistinct(F.when(F.col("toxic") == n, F.col("text_no"))).alias(name) for n, name in enumerate(("clean_texts", "toxic_texts"))],
        F.sum(F.when(F.col("toxic") == 0, F.size("words"))).alias("clean_words")))
    in_clean = words.where("toxic = 0").groupBy("lang", "word").count().select("*", lengths).groupBy("lang", start).agg(F.sum("count").alias("clean"))
    elsewhere = in_clean.join(totals, "lang").groupBy("start").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "clean"))).alias("uses"), F.max(F.col("clean") / F.col("clean_words")).alias("rate"))
    counted = (in_toxic.where(F.col("toxic") >= SUPPORT).join(elsewhere, "start", "left").join(totals, "lang")
               .withColumn("clean", F.coalesce(F.try_element_at("uses", F.col("lang")), F.lit(0))).fillna(0, ["rate"]))
    weight = F.log((F.col("toxic") + 0.5) / (F.col("toxic_texts") + 1)) - F.log((F.col("clean") + DOUBT) / (F.col("clean_texts") + DOUBT))
    # Uses in toxic and clean texts against an even spread over the language's texts.
    spread = (F.col("toxic") + F.col("clean")) / (F.col("toxic_texts") + F.col("clean_texts"))
    surprise = 2 * (F.col("toxic") * F.log(F.col("toxic") / (spread * F.col("toxic_texts")))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (spread * F.col("clean_texts")))).otherwise(0))
    kept = counted.withColumn("weight", weight).where((F.col("weight") >= LEAST_WEIGHT) & (surprise >= SIGNIFICANT))
    found = {(r.lang, r.start): r for r in kept.orderBy(F.desc("toxic"), "start", "lang").collect()}
    longer = defaultdict(list)
    for (lang, text), row in found.items():
        longer[lang, text[:-1]].append(row)
    terms, counts = {}, {}
    for (lang, text), row in found.items():
        if (lang, text[:-1]) in found:
            continue  # a longer start of the same term
        best = row
        while nearly_all := [r for r in longer[lang, best.start] if r.toxic >= 0.9 * row.toxic]:
            best = nearly_all[0]
        term = Term(best.start, float(best.weight), best.whole < 0.9 * best.toxic, rate=float(best.rate))
        if term.text not in terms or term.weight > terms[term.text].weight:
            terms[term.text], counts[term.text] = term, best
    candidates = list(terms.values())

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(candidates)
        for batch in batches:
            matches = [(n, *lexicon.find(word)) for n, word in zip(*(c.to_pylist() for c in batch.columns))]
            matches = [(n, term.text) for n, term, edits in matches if term and not edits]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in matches], pa.int64()), pa.array([t for _, t in matches], pa.string())], ["text_no", "term"])

    holders = words.where("toxic = 1").select("text_no", "word").mapInArrow(held, "text_no long, term string").groupBy("term").agg(F.collect_set("text_no").alias("texts"))
    least: dict[str, float] = {}
    for text in needed(counts, {r.term: set(r.texts) for r in holders.collect()}):
        least[counts[text].lang] = min(terms[text].weight, least.get(counts[text].lang, math.inf))
    chosen = [term for term in candidates if term.weight >= AS_STRONG * least.get(counts[term.text].lang, math.inf)]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(chosen)
        for batch in batches:
            found = (lexicon.find(word) for word in batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([term.text for term, edits in found if term and edits], pa.string())], ["term"])

    crowded = {r.term for r in words.where("toxic = 0").select("word").distinct().mapInArrow(near, "term string").distinct().collect()}
    return [replace(term, crowded=term.text in crowded) for term in chosen]


def context_weight(words: list[str], at: int) -> float:
    """1 where a hit is plain speech, less where it is quoted or mentioned."""
    before, after = words[max(0, at - CONTEXT) : at], words[at + 1 : at + 1 + CONTEXT]
    quoted = words[at][0] in QUOTES and words[at][-1:] in QUOTES or (
        any(w[0] in QUOTES for w in [*before, words[at]]) and any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in [words[at], *after] if w.rstrip(".,;:!?")))
    mentioned = any(w.strip(".,;:!?" + QUOTES) in REPORTING for w in [*before, *after])
    return QUOTED if quoted or mentioned else 1.0


def surprise(found: int, expected: float) -> float:
    """Log-likelihood ratio of more hits than ``expected``; 0 where there are no more."""
    if not expected:
        return math.inf
    return found * math.log(found / expected) - (found - expected) if found > expected else 0.0


def text_score(text: str, lexicon: Lexicon, clean: set[str]) -> float:
    """Chance that a text is toxic; words found harmless join ``clean``.

    The weights of its different matching words add up, but those of one term
    to no more than the surprise of so many in a clean text of this length.
    """
    words = text.lower().split()
    different = set(words)
    hits, terms = {}, defaultdict(list)
    for word in different - clean:
        weight, term = max((lexicon.hit(part) for part in PARTS.findall(word)), default=(0.0, None), key=lambda hit: hit[0])
        if term:
            hits[word] = weight
            terms[term].append(word)
        else:
            clean.add(word)
    heaviest = dict.fromkeys(hits, 0.0)
    for at, word in enumerate(words) if hits else ():
        if word in hits:
            heaviest[word] = max(heaviest[word], hits[word] * context_weight(words, at))
    evidence = sum(min(sum(heaviest[w] for w in matching), surprise(len(matching), term.rate * len(different))) for term, matching in terms.items())
    return 1 / (1 + math.exp(PRIOR - evidence))


def scored(docs: DataFrame, terms: list[Term]) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1. Whole texts are read; NULL and empty ones score as harmless."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, clean = Lexicon(terms), set()
        for batch in batches:
            if len(clean) > REMEMBERED:
                clean.clear()
            scores = [text_score(t or "", lexicon, clean) for t in batch.column(0).field("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["document", "toxicity"])

    rows = docs.select(F.struct("*").alias("document"))
    return rows.mapInArrow(score, StructType([rows.schema["document"], StructField("toxicity", DoubleType())]))


def learned_from(docs: DataFrame, labels: DataFrame, usable: Column) -> list[Term]:
    """Terms from the labelled documents that ``usable`` admits, ``SAMPLE`` of them at most."""
    known = labels.where(usable & F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("doc_id", "toxic")
    # The sample is small enough for every executor, so no other text moves.
    lang = F.col("lang") if "lang" in docs.columns else F.lit("").alias("lang")
    return learned_terms(stored(docs.select("doc_id", "text", lang).join(F.broadcast(known), "doc_id").select("text", "lang", "toxic"), "toxicity-sample"))


def rejected_removed(docs: DataFrame, terms: list[Term], threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, all columns kept."""
    return scored(docs, terms).where(F.col("toxicity") < threshold).select("document.*")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, fold = table(spark, folder, "documents").select("doc_id", "text", "lang"), held_out(5, 0)
    terms = learned_from(docs, table(spark, folder, "labels"), ~fold)
    scores = scored(docs.select("text", "doc_id"), terms).select("document.doc_id", F.col("toxicity").alias("score"))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
