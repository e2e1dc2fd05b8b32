"""Toxicity of texts by a weighted finite-state grammar.

Words become symbols (insult, harm, target, negation, reported speech, clause
end). A chain of transducers rewrites the symbols of each clause, so that an
insult is read with what surrounds it: aimed at someone, denied, or merely
quoted. A text's score is a logistic function of the clauses matched, whose
weights are learned from labelled texts, as are the insults that the built-in
lists lack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.batches import map_batches
from silverline.llm.tables import stored

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n\"“”«»]")
# Insults in English, German, French and Spanish; a text's words match whole.
INSULTS = """
idiot idiots moron morons stupid dumbass loser losers scum trash pathetic worthless disgusting bastard
idioten trottel dummkopf arschloch abschaum widerlich
idiote connard connasse crétin ordure salaud minable
idiota imbécil estúpido estúpida gilipollas basura asqueroso
""".split()
HARM = """
kill hurt destroy beat shoot stab strangle
töten umbringen verprügeln vernichten
tuer frapper détruire
matar golpear destruir
""".split()
TARGETS = """
you your yours he she they him her them his their this these those
du dich dir ihr euch er sie dieser diese
tu toi te vous il elle ils elles ce cette ces
tú ti usted ustedes él ella ellos ellas este esta
""".split()
NEGATIONS = "not no never nobody isn aren nicht kein keine nie pas jamais aucun nunca ningún".split()
REPORTS = "said says called calls wrote quoted allegedly sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

INSULT, DOUBTFUL, THREAT_VERB, TARGET, NEGATION, REPORT, CLAUSE_END, OTHER = "iwhtnr.o"
# Each transducer rewrites the clauses' symbols; later ones read what earlier ones wrote.
TRANSDUCERS = [
    (re.compile(r"(h)(?=o{0,2}t)"), "H"),  # harm with someone to suffer it is a threat
    (re.compile(r"(?<=t)([^.i]{0,4})i"), r"\1I"),  # an insult soon after its target
    (re.compile(r"i(?=o{0,2}t)"), "I"),  # or right before it
    (re.compile(r"n([^.iIH]{0,3})[iIH]"), r"n\1D"),  # denied
    (re.compile(r"r([^.iIH]{0,6})[iIH]"), r"r\1Q"),  # reported
]
# Matched clauses: aimed insult, plain insult, threat, denied, reported; then words that insult only at times.
CLAUSES = "IiHDQw"
# More matches of one kind than this add nothing to a score.
MOST_MATCHES = 4
# Weights before any label is seen: the bias, then one for each kind of clause.
PRIOR = np.array([-3.0, 3.5, 3.0, 3.5, 0.5, 0.5, 0.5])
# How many times likelier in toxic than in clean texts a learned stem must be.
LEAST_ODDS = 2
# A learned stem is doubtful above this share of clean texts among those that hold it.
MOST_CLEAN = 0.02
SHORTEST_STEM, LONGEST_STEM = 4, 8
REMEMBERED_WORDS = 500_000


class Symbols(dict):
    """Symbol of each token, worked out once per distinct token."""

    def __init__(self, stems: dict[str, str]):
        super().__init__()
        self.stems = stems
        self.fixed = {"'": OTHER}
        for words, symbol in ((TARGETS, TARGET), (REPORTS, REPORT), (NEGATIONS, NEGATION), (HARM, THREAT_VERB), (INSULTS, INSULT)):
            self.fixed |= dict.fromkeys(words, symbol)

    def __missing__(self, token: str) -> str:
        if not token[0].isalpha():
            symbol = REPORT if token in "\"“”«»" else CLAUSE_END
        else:
            # Of several stems the insult, which sorts before the doubtful symbol, wins.
            symbol = min((self.stems[s] for s in stems_of(token) if s in self.stems), default=self.fixed.get(token, OTHER))
        if len(self) < REMEMBERED_WORDS:
            self[token] = symbol
        return symbol


def stems_of(word: str) -> list[str]:
    """Beginnings of a word, and the whole word with an end mark."""
    return [word[:n] for n in range(SHORTEST_STEM, min(LONGEST_STEM, len(word)) + 1)] + [word + "$"]


def clause_counts(text: str | None, symbols: Symbols) -> tuple[int, ...]:
    """How often each kind of clause in ``CLAUSES`` matches, up to ``MOST_MATCHES``."""
    line = "".join(map(symbols.__getitem__, TOKEN.findall((text or "").lower())))
    if not any(c in line for c in (INSULT, DOUBTFUL, THREAT_VERB)):
        return (0,) * len(CLAUSES)
    for pattern, written in TRANSDUCERS:
        line = pattern.sub(written, line)
    return tuple(min(MOST_MATCHES, line.count(c)) for c in CLAUSES)


@dataclass
class ToxicityGrammar:
    """Learned stems with their symbols (insult or doubtful) and the weights of the matched clauses."""

    stems: dict[str, str] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + counts @ self.weights[1:])))


def _cover(stems_by_text: list[set[str]], cost: dict[str, float], least: int) -> list[str]:
    """Stems chosen one by one, each for the toxic texts that no earlier one explains.

    ``cost`` is what a stem's clean texts weigh against that; of equals the shortest wins.
    """
    chosen, left = [], stems_by_text
    while left:
        gains = Counter(s for stems in left for s in stems)
        stem = max(gains, key=lambda s: (gains[s] - cost[s], -len(s), s))
        if gains[stem] - cost[stem] < least:
            break
        chosen.append(stem)
        left = [stems for stems in left if stem not in stems]
    return chosen


def _fit_weights(table: pd.DataFrame) -> np.ndarray:
    """Logistic regression on counted patterns, held near ``PRIOR`` where labels say little."""
    x = np.column_stack([np.ones(len(table)), *(table[f"c{k}"] for k in range(len(CLAUSES)))]).astype(float)
    total, toxic, weights = table["n"].to_numpy(float), table["toxic"].to_numpy(float), PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - total * p) - (weights - PRIOR)
        step = np.linalg.solve((x * (total * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
        weights += np.clip(step, -1, 1)
    return weights


def sampled_labels(labels: DataFrame, rows_per_label: int = 4000, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """About ``rows_per_label`` rows of each label, 0 and 1, chosen by a hash of the id.

    The sample's size does not grow with the table, so it may be broadcast.
    """
    known = labels.where(F.col(label_col).isin(0, 1))
    counts = {r[label_col]: r["count"] for r in known.groupBy(label_col).count().collect()}
    if not counts:
        return known
    share = F.coalesce(*[F.when(F.col(label_col) == t, F.lit(min(1.0, rows_per_label / n))) for t, n in counts.items()])
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < 1_000_000 * share)


def fit_toxicity(
    labelled: DataFrame, rows_per_label: int = 4000, least_texts: int = 8, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityGrammar:
    """Learn insult stems and clause weights from rows labelled 1 (toxic) or 0.

    Uses about ``rows_per_label`` distinct texts of each label, chosen by a
    hash. A stem is learned when at least ``least_texts`` toxic texts that no
    other stem explains hold it. Null texts and labels teach nothing; without
    any labels the built-in lists and weights hold.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("toxic"), F.xxhash64(id_col).alias("draw"))
    rows = rows.where("text is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not counts:
        return ToxicityGrammar()
    share = F.coalesce(*[F.when(F.col("toxic") == t, F.lit(min(1.0, rows_per_label / n))) for t, n in counts.items()])
    sample = stored(rows.where(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * share).select("text", "toxic").distinct(), "toxicity-sample")

    def stems(text: str) -> set[str]:
        return {s for w in set(TOKEN.findall(text.lower())) if w[0].isalpha() for s in stems_of(w)}

    def count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {label: Counter(s for t in part for s in stems(t)) for label, part in batch.groupby("toxic")["text"]}
            for label, found in seen.items():
                yield pd.DataFrame({"stem": list(found), "bad": [n * int(label) for n in found.values()], "good": [n * int(1 - label) for n in found.values()]})

    totals = sample.mapInPandas(count_stems, "stem string, bad long, good long").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    weigh = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    likely = {r["stem"]: r for r in totals.where(F.col("bad") - LEAST_ODDS * weigh * F.col("good") >= least_texts).collect()}

    def find_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(s for s in stems(t) if s in likely) for t in batch["text"]]
            yield pd.DataFrame({"stems": found})

    held = sample.where("toxic = 1").mapInPandas(find_stems, "stems array<string>").collect()
    cost = {s: LEAST_ODDS * weigh * r["good"] for s, r in likely.items()}
    chosen = {
        s: INSULT if likely[s]["good"] * weigh <= MOST_CLEAN * likely[s]["bad"] else DOUBTFUL
        for s in _cover([set(r["stems"]) for r in held if r["stems"]], cost, least_texts)
    }
    kinds = [f"c{k}" for k in range(len(CLAUSES))]

    def count_clauses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = Symbols(chosen)
        for batch in batches:
            yield pd.DataFrame([clause_counts(t, symbols) for t in batch["text"]], columns=kinds).assign(toxic=batch["toxic"].to_numpy())

    matched = sample.mapInPandas(count_clauses, ", ".join(f"{k} int" for k in kinds) + ", toxic int")
    return ToxicityGrammar(chosen, _fit_weights(matched.groupBy(*kinds).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas()))


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``, judged on its whole text.

    ``score`` runs from 0 to 1, higher meaning likelier toxic. Null and empty
    texts match no clause and get the lowest score in use. Repeated rows give
    repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = Symbols(grammar.stems)
        for batch in batches:
            counts = np.array([clause_counts(t, symbols) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": grammar.scores(counts)})

    return map_batches(rows, run, f"doc_id {id_type}, score double")
