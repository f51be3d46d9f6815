"""Toxic clauses found by a weighted pattern grammar.

Insults are learned from labelled documents: words and word beginnings that
toxic documents use and others hardly do. Threats, targets, negation and
reported speech are short word lists. Each of these is a small finite-state
transducer that reads a clause and marks the hits it concerns, such as an
insult after a target or behind a negation; composed, they make one machine
that turns a clause into marked hits. How much a marked hit tells is learned
from the labelled documents too, on texts that had no part in choosing the insults.
A document's score is the probability that the worst hit of any clause gives.

Null and empty texts get the score of texts without a hit. Unlabelled
documents, and labels without a document, teach nothing.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from zwatch.sources.staging import stored
from zwatch.sources.tables import read_table

#: The grammar is learned from about so many labelled documents at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Lengths of word beginnings that may become insults.
STEMS = (4, 5, 6)
#: An insult occurs in this share of toxic texts, and in three at least.
MIN_SUPPORT = 0.01
#: So many of all word forms, at most, are expected to pass for insults by chance.
MAX_CHANCE = 0.5
#: Log-odds from which a form is a mild or a strong insult.
MILD, STRONG = 3.0, 5.0
#: Documents from this score on count as toxic.
TOXIC_SCORE = 0.3

#: Closed word classes of the grammar, in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy burn beat töten vernichten verletzen tuer détruire frapper matar destruir golpear",
    "target": "you your yours he him she her they them du dich dir ihr euch tu toi vous eux usted ustedes ti ellos",
    "negation": "not never no isn aren wasn don nicht kein keine nie pas jamais nunca jamás",
    "report": "said says called calls wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
HITS = ("insult", "mild insult", "threat")
END = "end"
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Transducer:
    """Reads symbols and writes symbols; step maps (state, symbol) to (state, symbol written).

    Pairs that aren't in step keep the state and pass the symbol on. State 0 begins every clause.
    """

    step: Mapping[tuple[int, str], tuple[int, str]]
    states: int

    def read(self, state: int, symbol: str) -> tuple[int, str]:
        return self.step.get((state, symbol), (state, symbol))


def marks_after(cue: str, mark: str, symbols: Iterable[str]) -> Transducer:
    """Marks the hits that follow a cue in the same clause."""
    return Transducer({(0, cue): (1, cue)} | {(1, s): (1, f"{mark} {s}") for s in symbols}, 2)


def compose(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One machine that does what second does with first's output."""
    step = {}
    for a in range(first.states):
        for b in range(second.states):
            for symbol in symbols:
                a2, between = first.read(a, symbol)
                b2, written = second.read(b, between)
                step[a * second.states + b, symbol] = (a2 * second.states + b2, written)
    return Transducer(step, first.states * second.states)


def build_grammar() -> Transducer:
    """Targets, then negation, then reported speech."""
    read = [*HITS, *WORDS]
    machine, hits = Transducer({}, 1), list(HITS)
    for cue, mark in (("target", "aimed"), ("negation", "denied"), ("report", "reported")):
        machine = compose(machine, marks_after(cue, mark, hits), read)
        hits += [f"{mark} {h}" for h in hits]
    return machine


class Tagger(dict):
    """The grammar symbol of a token, or None; remembers the tokens it has seen."""

    LIMIT = 500_000

    def __init__(self, insults: Mapping[str, float]):
        self.insults = insults
        self.known = {word: tag for tag, words in WORDS.items() for word in words.split()}
        self.known |= dict.fromkeys(".!?;:\n", END)

    def __missing__(self, token: str) -> str | None:
        forms = [token + "$", *(token[:n] for n in STEMS if len(token) > n)]
        odds = max(self.insults.get(form, 0.0) for form in forms)
        tag = "insult" if odds >= STRONG else "mild insult" if odds >= MILD else self.known.get(token)
        if len(self) >= self.LIMIT:
            self.clear()
        self[token] = tag
        return tag


def clause_hits(text: str, tagger: Tagger, grammar: Transducer) -> list[frozenset[str]]:
    """The marked hits of every clause that has any."""
    tags = [tag for tag in map(tagger.__getitem__, TOKEN.findall(text.lower())) if tag]
    if not any(tag in HITS for tag in tags):
        return []
    clauses, state, hits = [], 0, set()
    for tag in [*tags, END]:
        if tag != END:
            state, written = grammar.read(state, tag)
            if written.endswith(HITS):
                hits.add(written)
        else:
            if hits:
                clauses.append(frozenset(hits))
            state, hits = 0, set()
    return clauses


@dataclass(frozen=True)
class ToxicityModel:
    insults: dict[str, float]
    #: Log-odds of a text without hits, and what each marked hit adds.
    base: float
    weights: dict[str, float]

    def scorer(self) -> Callable[[str | None], float]:
        tagger, grammar = Tagger(self.insults), build_grammar()

        def score(text: str | None) -> float:
            clauses = clause_hits(text or "", tagger, grammar)
            worst = max((self.weights.get(hit, 0.0) for clause in clauses for hit in clause), default=0.0)
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.base + worst))))

        return score


def word_forms(text: str) -> set[str]:
    """The words of a text, each ending in $, and their beginnings."""
    words = set(WORD.findall(text.lower()))
    return {word + "$" for word in words} | {word[:n] for n in STEMS for word in words if len(word) > n}


def chance(toxic: int, clean: int, toxic_share: float) -> float:
    """Upper bound of the probability that a word used in so many texts, whatever their kind, is in so many toxic ones."""
    used, surprise = toxic + clean, 0.0
    for n, share in ((toxic, toxic_share), (clean, 1 - toxic_share)):
        surprise += n * math.log(n / (used * share)) if n else 0.0
    return math.exp(-surprise) if toxic > used * toxic_share else 1.0


def learn_insults(train: DataFrame) -> dict[str, float]:
    """Log-odds of the word forms that mark toxic texts (text, toxic).

    Among very many rare words, some occur in a few toxic texts by chance alone.
    A form must occur in more of them than that explains, for as many forms as
    there are.

    Toxic texts that are near copies of each other share the three words of the
    smallest checksum, and count once. Shorter texts count once if all their words
    are the same.
    """

    def toxic_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                forms = list(word_forms(text.as_py()))
                words = WORD.findall(text.as_py().lower())
                family = min((zlib.crc32(" ".join(three).encode()) for three in zip(words, words[1:], words[2:])),
                             default=zlib.crc32(" ".join(words).encode()))
                yield pa.RecordBatch.from_arrays([pa.array([family] * len(forms), pa.int64()),
                                                  pa.array(forms, pa.string())], names=["family", "form"])

    toxic, clean = (stored(train.filter(F.col("toxic") == x).select("text"), "labelled") for x in (1, 0))
    pairs = stored(toxic.mapInArrow(toxic_forms, "family long, form string").distinct(), "toxic-forms")
    families, n_clean = pairs.select("family").distinct().count(), clean.count()
    n_forms = pairs.select("form").distinct().count()
    # A form in 1% of the families: there are at most 100 times as many as a text has.
    used = {row["form"]: row["n"] for row in pairs.groupBy("form").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= max(3, MIN_SUPPORT * families)).collect()}

    def clean_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(used.keys() & word_forms(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["form", "n"])

    counted = clean.mapInArrow(clean_forms, "form string, n long").groupBy("form").agg(F.sum("n").alias("n"))
    in_clean = {row["form"]: row["n"] for row in counted.collect()}
    odds = {form: math.log((n + 0.5) / (families + 1)) - math.log((in_clean.get(form, 0) + 0.5) / (n_clean + 1))
            for form, n in used.items()}
    likely = lambda form: n_forms * chance(used[form], in_clean.get(form, 0), families / (families + n_clean))
    return {form: x for form, x in odds.items() if x >= MILD and likely(form) <= MAX_CHANCE}


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """The grammar's insults and weights, from labels (doc_id, toxic) of some of the documents."""
    known = labels.filter("doc_id is not null and toxic is not null")
    share = int(min(1.0, max_rows / max(1, known.count())) * (1 << 30))
    sample = (known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    train = stored(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id"),
                   "labelled-texts")
    # A third of the texts is kept from the choice of insults, to tell what a hit is worth.
    third = F.pmod(F.xxhash64("doc_id", F.lit("third")), F.lit(3)) == 0
    insults = learn_insults(train.filter(~third))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger, grammar = Tagger(insults), build_grammar()
        for batch in batches:
            found = [sorted(frozenset().union(*clause_hits(text.as_py(), tagger, grammar))) or [""]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))],
                                             names=["toxic", "hits"])

    seen = (train.filter(third).select("text", "toxic").mapInArrow(hits, "toxic int, hits array<string>")
            .select("toxic", F.explode("hits").alias("hit")).groupBy("hit")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    odds = {row["hit"]: math.log((row["toxic"] + 0.5) / (row["clean"] + 0.5)) for row in seen.collect()}
    base = odds.pop("", 0.0 if odds else -1.0)
    return ToxicityModel(insults, base, {hit: max(0.0, x - base) for hit, x in odds.items()})


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The given columns of docs and toxicity, the probability that the text is toxic."""
    columns = list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(text.as_py()) for text in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), scores], names=[*columns, "toxicity"])

    schema = StructType([*(docs.schema[c] for c in columns), StructField("toxicity", DoubleType())])
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels teach nothing, so that they can test the grammar."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that don't count as toxic, by a grammar learned from their labels."""
    model = learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model, docs.columns).filter(F.col("toxicity") < TOXIC_SCORE).select(docs.columns)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(docs, learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
