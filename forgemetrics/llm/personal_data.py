"""Finds personal data in texts: by form, and numbers that look like it by a learned judgement.

Generators propose spans with high recall, and spans of different kinds may
overlap. Addresses, card and phone numbers that pass the checks of their kind
are personal data. Whether any other long number is, say a phone number without its
plus sign, boosted trees decide from its format and the words around it. They learn
from the corpus itself: numbers that the checks confirm against all others.
Scores are calibrated on numbers set aside, and a number is selected if the wanted share of
those with its score is confirmed.

All work on the texts is done by built-in expressions. Patterns never step
back over a long run of characters, so a text costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemetrics.llm.staging import written

# A generator for each kind. A run of characters is tried from its first one, or where the last find ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NUMBER = r"\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+"
KINDS = [*PATTERNS, "number"]
CONTEXT = 30
FEATURES = {
    "digits": lambda x: F.length(_digits(x.text)),
    "groups": lambda x: F.regexp_count(x.text, F.lit("[0-9]+")),
    "first_group": lambda x: F.length(F.regexp_extract(x.text, "[0-9]+", 0)),
    "last_group": lambda x: F.length(F.regexp_extract(x.text, "[0-9]+$", 0)),
    "longest_zero": lambda x: F.length(F.regexp_extract(x.text, "00+", 0)),
    "brackets": lambda x: F.regexp_count(x.text, F.lit("[()]")),
    "dots": lambda x: F.regexp_count(x.text, F.lit("[.]")),
    "dashes": lambda x: F.regexp_count(x.text, F.lit("-")),
    "spaces": lambda x: F.regexp_count(x.text, F.lit(" ")),
    "checksum": lambda x: _checksum(x.text).cast("int"),
    "stands_free": lambda x: (~x.before.rlike(r"[\p{L}0-9_#$%&=/:,.-]\z") & ~x.after.rlike(r"\A[\p{L}0-9_%/:=]")).cast("int"),
    "called": lambda x: F.lower(x.before).rlike("phone|call|tel|mobile|cell|fax|contact|reach").cast("int"),
    "paid": lambda x: F.lower(x.before).rlike("card|visa|account|iban|pay").cast("int"),
    "counted": lambda x: F.lower(x.before).rlike(r"id|no\.|number|version|isbn|order|date|[$€£]").cast("int"),
}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _checksum(text: Column) -> Column:
    return F.call_function("luhn_check", _digits(text))


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


_FOUND = "array<struct<start: int, end: int, text: string, before: string, after: string>>"


def _finds(text: Column, pattern: str) -> Column:
    """Leftmost, not overlapping finds of a pattern, with their places and the characters around them."""
    # A mark before and after each find cuts the text into pieces; every second one is a find.
    pieces = F.split(F.regexp_replace(F.replace(text, F.lit("\x01"), F.lit("\x02")), f"({pattern})", "\x01$1\x01"), "\x01")

    def joined(parts: Column, size: Callable[[Column], Column], item: Callable[[Column, Column], Column], kind: str) -> Column:
        """The array of ``item(part, place)``, with the place after the last part."""
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("items")), lambda done, part: F.struct(
            (done.at + size(part)).alias("at"), F.concat(done["items"], item(part, done.at)).alias("items")))

    def spans(p: Column) -> Column:
        # Places are summed within blocks of pieces first, as an array is copied for each item added to it.
        local = F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / 500).cast("int")), lambda b: joined(
            F.slice(p, b * 500 + 1, F.lit(500)), F.length, lambda part, at: F.array(at), "array<int>"))
        starts = joined(local, lambda block: block.at, lambda block, at: F.transform(block["items"], lambda x: x + at),
                        "array<int>")["items"]
        return _let(starts, lambda s: F.transform(F.sequence(F.lit(1), F.size(p) - 2, F.lit(2)), lambda k: F.struct(
            F.get(s, k).alias("start"), F.get(s, k + 1).alias("end"), F.get(p, k).alias("text"),
            F.right(F.get(p, k - 1), F.lit(CONTEXT)).alias("before"), F.left(F.get(p, k + 1), F.lit(CONTEXT)).alias("after"))))

    found = _let(pieces, lambda p: F.when(F.size(p) > 1, spans(p)))
    return F.coalesce(F.when(text.rlike(pattern), found), F.array().cast(_FOUND))


def _checks() -> dict[str, Callable[[Column], Column]]:
    """The checks of each kind on a find."""
    digits = lambda x, low, high: F.length(_digits(x.text)).between(low, high)
    return {
        "email": lambda x: F.lit(True),
        # A part is at most 255 if three digits are left of it at most without leading zeros.
        "ip": lambda x: ~x.text.rlike(r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"),
        "card": lambda x: digits(x, 14, 19) & _checksum(x.text),
        "phone": lambda x: digits(x, 10, 15),
    }


def _known(text: Column) -> Column:
    """Finds that pass the checks of their kind, by start, then kind as in ``KINDS``."""
    checked = (F.filter(_finds(text, PATTERNS[kind]), check) for kind, check in _checks().items())
    return F.array_sort(F.concat(*(_ranked(found, rank) for rank, found in enumerate(checked))))


def _ranked(found: Column, rank: int) -> Column:
    return F.transform(found, lambda x: F.struct(x.start.alias("start"), F.lit(rank).alias("rank"), x.end.alias("end")))


def _overlaps(spans: Column, x: Column) -> Column:
    return F.exists(spans, lambda s: (s.start < x.end) & (x.start < s.end))


@dataclass(frozen=True)
class Judge:
    """Boosted trees as nested (feature, threshold, left, right) or leaf values, and the least score to select."""

    trees: list = field(default_factory=list)
    threshold: float | None = None

    def score(self, x: Column) -> Column:
        """Log odds of a find, halved."""

        def value(node, f: Column) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, limit, left, right = node
            return F.when(f[name] <= limit, value(left, f)).otherwise(value(right, f))

        return _let(_features(x), lambda f: sum((value(t, f) for t in self.trees), F.lit(0.0)))


def _features(x: Column) -> Column:
    return F.struct(*(f(x).cast("double").alias(name) for name, f in FEATURES.items()))


def _nested(node, names: list[str], weight: float):
    """A fitted tree's nodes as tuples, with its leaves weighted."""
    if node.subtreeDepth() == 0:
        return weight * node.prediction()
    split = node.split()
    return (names[split.featureIndex()], split.threshold(), _nested(node.leftChild(), names, weight),
            _nested(node.rightChild(), names, weight))


def numbers(docs: DataFrame) -> DataFrame:
    """Every long number of the documents: its features, and whether a span known by its form confirms it."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(_finds(text, NUMBER).alias("numbers"), text.alias("text")).where(F.size("numbers") > 0)
    found = found.select("numbers", _known(F.col("text")).alias("known"))
    return found.select(F.explode(F.transform("numbers", lambda x: F.struct(
        _features(x).alias("f"), _overlaps(F.col("known"), x).cast("double").alias("label"),
        F.xxhash64(x.text, x.before, x.after).alias("lot")))).alias("x")).select("x.f.*", "x.label", "x.lot")


def train(docs: DataFrame, precision: float = 0.98) -> Judge:
    """Learn to judge numbers from all those of the documents.

    The trees are fitted on three quarters of them. The others, set aside by a hash,
    give the least score of which the share ``precision`` is confirmed. Numbers with
    the same features and label are one row that weighs as many.
    A corpus that lacks confirmed or other numbers gives a judge that selects none.
    """
    names = list(FEATURES)
    alike = [(F.pmod("lot", F.lit(4)) == 0).alias("aside"), "label", *names]
    rows = written(numbers(docs).groupBy(*alike).agg(F.count(F.lit(1)).cast("double").alias("weight"))
                   .sortWithinPartitions("aside", "label", *names))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    fitted = rows.where("not aside")
    if fitted.agg(F.count_distinct("label")).first()[0] < 2:
        return Judge()
    model: GBTClassificationModel = GBTClassifier(maxIter=15, maxDepth=3, seed=1, weightCol="weight").fit(fitted)
    trees = [_nested(t._call_java("rootNode"), names, w) for t, w in zip(model.trees, model.treeWeights)]
    scored = model.transform(rows.where("aside")).select("label", "weight", vector_to_array("rawPrediction")[1].alias("score"))
    if scored.isEmpty():
        return Judge()
    # Numbers confirmed by their form are in the majority, so each score needs a share of its own.
    calibrated = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(scored)
    sure = [score for score, share in zip(calibrated.boundaries, calibrated.predictions) if share >= precision]
    return Judge(trees, float(min(sure)) if sure else None)


def personal_data(judge: Judge) -> Column:
    """Personal data in a ``text`` column, as a struct of two arrays of (kind, start, end).

    ``base`` has the spans known by their form, ``spans`` also the numbers that
    the judge selects and no other span overlaps. Both are by start, then kind. Places are
    characters, the end exclusive. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    named = lambda spans: F.transform(spans, lambda s: F.struct(
        F.get(F.array(*map(F.lit, KINDS)), s["rank"]).alias("kind"), s.start.alias("start"), s.end.alias("end")))

    def more(known: Column) -> Column:
        if judge.threshold is None:
            return known
        chosen = F.filter(_finds(text, NUMBER), lambda x: ~_overlaps(known, x) & (judge.score(x) >= judge.threshold - 1e-9))
        return F.array_sort(F.concat(known, _ranked(chosen, len(PATTERNS))))

    return _let(_known(text), lambda known: F.struct(named(known).alias("base"), named(more(known)).alias("spans")))


def redacted(judge: Judge) -> Column:
    """The ``text`` column with a mark like [PHONE] in place of each span; of overlapping spans the first counts."""
    spans = personal_data(judge)["spans"]
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    piece = lambda a, b: F.substring(F.col("text"), a + 1, b - a)
    step = lambda x, s: F.when(s.start < x.at, F.struct(F.greatest(x.at, s.end).alias("at"), x.done.alias("done"))).otherwise(
        F.struct(s.end.alias("at"), F.concat(x.done, piece(x.at, s.start), F.lit("["), F.upper(s.kind), F.lit("]")).alias("done")))
    return F.aggregate(spans, start, step, lambda x: F.concat(x.done, piece(x.at, F.length("text"))))
