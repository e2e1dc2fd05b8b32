"""Personal data in texts: strict formats always, likelier variants by boosted trees.

Addresses, IP addresses, card and phone numbers in their strict formats count
as found. Looser patterns then propose further spans, such as spelled-out mail
addresses or local phone numbers, many of which are order numbers or dates.
Boosted trees judge these by format and by the words around them; a threshold
calibrated for precision decides which ones stay.

The trees are fitted on a table of made-up examples and scored as plain
expressions, so texts are read once and only by DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.edits import let

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the lookbehinds leave the matches as they are but keep long runs from being tried at every place.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals: many, not all of them personal.
LOOSE = {
    "email": r"(?i)\b[a-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[a-z0-9-]{1,63}\x20?(?:\(dot\)|\[dot\]|\x20dot\x20|\.)\x20?[a-z]{2,10}\b",
    "ip": r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}:){3,7}:?[0-9a-f]{1,4}(?![0-9a-f:])",
    "card": r"(?<![0-9+.-])(?<![0-9]\x20)[0-9]{4}[\x20.-]?[0-9]{4,6}[\x20.-]?[0-9]{4,5}(?:[\x20.-]?[0-9]{4})?(?![\x20.-]?[0-9])",
    "phone": r"(?<![0-9+.-])(?<![0-9]\x20)\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}(?:[\x20./-]?[0-9]{2,4}){0,2}(?![\x20./-]?[0-9])",
}

# Words near a span that tell what it is, in the languages of the corpus.
CUES = {
    "contact": "call|phone|tel|mobile|whatsapp|reach|ring|anrufen|telefon|llame|llama|tel[eé]fono|m[oó]vil|appelez|t[eé]l[eé]phone|portable|fax",
    "mail": "mail|write|contact|address|schreib|adresse|correo|escriba|courriel|[eé]crivez",
    "card": "card|visa|mastercard|amex|pay|karte|tarjeta|carte|iban",
    "host": r"\bip\b|host|server|login|logged|client|angemeldet|servidor|serveur|connexion",
    "thing": "order|invoice|isbn|version|part|page|pages|ticket|serial|article|figure|table|between|from|since|rechnung|bestell|nummer|seite|pedido|factura|p[aá]gina|commande|facture|lot|code|mac|checksum|look",
}

# Made-up examples: what stands before a span, and spans of each kind. The trees learn that the first
# leads point to a person and the others don't; spans under OTHER are never personal.
LEADS = {
    "email": (["Write to ", "my mail is ", "Contact: ", "Escriba a ", "Schreib an ", "Mail me: "], ["Look at ", "We met at part ", "see version ", "page "]),
    "ip": (["logged in from ", "the client ip was ", "host ", "angemeldet von ", "login "], ["mac ", "checksum ", "serial ", "the code ", "lot "]),
    "card": (["my card ", "Visa: ", "pay with ", "meine Karte ", "tarjeta ", "carte "], ["invoice ", "order no. ", "serial ", "isbn ", "Rechnung ", "pedido "]),
    "phone": (["Call me on ", "phone: ", "tel. ", "my mobile is ", "Telefon ", "llame al ", "appelez le "], ["order ", "invoice no. ", "pages ", "between ", "version ", "ticket ", "factura "]),
}
SPANS = {
    "email": ["jane.roe (at) mail.example.org", "max [at] post [dot] example", "li at example dot com", "ana7 (at) correo.example"],
    "ip": ["2001:db8:0:12:aa:1:2:7", "fe80:0:0:0:1:2:3:4", "2001:db8:77:1:9:8:7:6"],
    "card": ["3782 822463 10005", "4111.1111.1111.1111", "5500 0000 0000 04", "6011-0009-9013-942"],
    "phone": ["(020) 7946 0123", "555-0142", "0171 555 0199", "030/555 0177", "(415) 555-0133", "91 555 01 22"],
}
OTHER = {
    "email": ["look at this.then", "stand at home.and"],
    "ip": ["12:30:45:10", "00:1:22:3:44"],
    "card": ["2021 2022 2023", "1000-2000-3000"],
    "phone": ["1990-1995", "2019/2020", "12.500", "100-2000"],
}
TREES, DEPTH = 12, 3
# The share of accepted examples that must be personal, on the rows kept back from fitting.
LEAST_PRECISION = 0.95

_LEFT, _RIGHT = 32, 8
_BLOCK = 256


def matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern, leftmost and not overlapping, as an array of ``(start, end, value, before, after)``.

    Places count code points from 0, the end not included. ``before`` and
    ``after`` hold a few characters around the match.
    """
    def located(x: Column) -> Column:
        gaps, values, sizes = x["gaps"], x["values"], x["sizes"]
        total = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), lambda a, b: a + b)
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")), lambda b: total(F.slice(sizes, b * _BLOCK + 1, _BLOCK)))

        def at(value: Column, i: Column, blocks: Column) -> Column:
            # Whole blocks first, so that a text with very many matches doesn't cost their number squared.
            block = F.floor(i / _BLOCK).cast("int")
            start = total(F.slice(blocks, 1, block)) + total(F.slice(sizes, block * _BLOCK + 1, i % _BLOCK)) + F.char_length(gaps[i])
            return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"),
                            F.right(gaps[i], F.lit(_LEFT)).alias("before"), F.left(gaps[i + 1], F.lit(_RIGHT)).alias("after"))
        return let(blocks, lambda b: F.transform(values, lambda v, i: at(v, i, b)))

    def sized(x: Column) -> Column:
        sizes = F.zip_with(F.slice(x["gaps"], 1, F.size(x["values"])), x["values"], lambda g, v: (F.char_length(g) + F.char_length(v)).cast("bigint"))
        return F.struct(x["gaps"].alias("gaps"), x["values"].alias("values"), sizes.alias("sizes"))

    found = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    return let(found, lambda x: let(sized(x), located))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a strict pattern is what it looks like."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.char_length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """Spans of a kind in its strict format; a match that isn't valid is dropped, without another try inside it."""
    return F.filter(matches(text, STRICT[kind]), lambda m: _valid(kind, m["value"]))


def _features(kind: str, m: Column) -> list[Column]:
    """Format and context of a proposed span, as numbers."""
    value, around, digits = m["value"], F.lower(F.concat_ws(" ", m["before"], m["after"])), _digits(m["value"])
    year = r"^(?:19|20)[0-9]{2}\b"
    flags = [F.lit(kind == k) for k in KINDS] + [around.rlike(cue) for cue in CUES.values()] + [
        value.contains("("), value.contains("."), value.contains("/"), value.rlike(year), F.coalesce(F.call_function("luhn_check", digits), F.lit(False))]
    numbers = [F.char_length(digits), F.char_length(value), F.size(F.split(value, "[^0-9A-Za-z]+"))]
    return [c.cast("double") for c in flags + numbers]


def examples(spark: SparkSession) -> DataFrame:
    """``(kind, before, value, personal, kept_back)``: the made-up spans, each after each lead of its kind."""
    rows = []
    for kind, (personal, other) in LEADS.items():
        for spans, known in ((SPANS[kind], True), (OTHER[kind], False)):
            rows += [(kind, lead, span, known and lead in personal) for lead in personal + other for span in spans]
    return spark.createDataFrame([(*row, k % 4 == 3) for k, row in enumerate(rows)], "kind string, before string, value string, personal boolean, kept_back boolean")


class SpanModel:
    """Boosted trees for proposed spans, as expressions, and the score from which a span is personal."""

    def __init__(self, trees: list, weights: list[float], threshold: float) -> None:
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def score(self, features: Column) -> Column:
        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, limit, low, high = node
            return F.when(features[feature] <= limit, value(low)).otherwise(value(high))

        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            total = total + value(tree) * weight
        return total


def _nodes(node):
    """A fitted tree as nested (feature, limit, low, high) tuples with numbers as leaves."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nodes(node.leftChild()), _nodes(node.rightChild())


def fit_spans(labelled: DataFrame, least_precision: float = LEAST_PRECISION) -> SpanModel:
    """Fit trees on rows like those of :func:`examples`; rows kept back calibrate the threshold."""
    m = {c: F.col(c) for c in ("before", "value")} | {"after": F.lit("")}
    features = F.coalesce(*(F.when(F.col("kind") == kind, F.array(*_features(kind, m))) for kind in KINDS))
    rows = labelled.select(features.alias("f"), F.col("personal").cast("double").alias("label"), "kept_back").coalesce(1)
    fitting = rows.where(~F.col("kept_back")).withColumn("features", array_to_vector("f"))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(fitting)
    model = SpanModel([_nodes(tree._java_obj.rootNode()) for tree in fitted.trees], list(fitted.treeWeights), 0.0)
    scored = sorted(rows.where("kept_back").select(model.score(F.col("f")), "label").collect(), reverse=True)
    right, threshold = 0, float("inf")
    for k, (score, label) in enumerate(scored, 1):
        right += label
        tied = k < len(scored) and scored[k][0] == score
        if not tied and right >= least_precision * k:
            threshold = score
    model.threshold = threshold
    return model


def personal_data(docs: DataFrame, model: SpanModel | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``spans``, arrays of ``(kind, start, end)`` ordered by kind and start.

    ``strict`` holds the spans in strict formats; ``spans`` adds those that the
    trees select. Where spans overlap, strict ones stay and of two others the
    likelier. Null texts have none. Columns named ``strict`` or ``spans`` are
    replaced.
    """
    model = model or fit_spans(examples(docs.sparkSession))
    text = F.coalesce(F.col(text_col), F.lit(""))

    def judged(kind: str) -> Column:
        score = lambda m: let(F.array(*_features(kind, m)), model.score)
        rated = F.transform(matches(text, LOOSE[kind]), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), score(m).alias("score"), F.lit(KINDS.index(kind)).alias("kind")))
        return F.filter(rated, lambda m: m["score"] >= model.threshold)

    def strict(kind: str) -> Column:
        return F.transform(strict_spans(text, kind), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(float("inf")).alias("score"), F.lit(KINDS.index(kind)).alias("kind")))

    def without_overlaps(spans: Column) -> Column:
        beaten = lambda m, other: F.coalesce((other["score"] > m["score"]) & (other["start"] < m["end"]) & (m["start"] < other["end"]), F.lit(False))
        return F.filter(spans, lambda m, i: (m["score"] == float("inf")) | ~(beaten(m, F.get(spans, i - 1)) | beaten(m, F.get(spans, i + 1))))

    def named(spans: Column) -> Column:
        by_kind = F.array_sort(F.transform(spans, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))))
        names = F.array(*map(F.lit, KINDS))
        return F.transform(by_kind, lambda m: F.struct(names[m["kind"]].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    found = let(F.concat(*(strict(k) for k in KINDS)), lambda s: F.struct(
        named(s).alias("strict"),
        let(F.array_sort(F.concat(s, *(judged(k) for k in KINDS))), lambda x: named(without_overlaps(x))).alias("spans")))
    kept = [c for c in docs.columns if c not in ("strict", "spans")]
    # Through an array that is exploded, so that later columns don't search the texts again.
    return docs.select(*kept, F.explode(F.array(found)).alias("__found")).select(*kept, "__found.strict", "__found.spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",")
