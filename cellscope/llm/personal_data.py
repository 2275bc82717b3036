"""Finding personal data: fixed patterns, and more spans that boosted trees pick.

The fixed patterns (email, ip, card, phone) decide by themselves. Generous
generators then propose further spans that may overlap. What is known about some
of them (they hold a valid fixed span, or are declared as a secret) trains
boosted trees on their format and context, which judge the rest. Features are
small integers, so the trees learn from one count per combination, taken over
all documents. The score limit is calibrated on spans that the trees didn't see.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables
from cellscope.sources.tables import read_table

# Patterns of the fixed kinds, in the order in which equal starts are listed. They are
# written so that a match never has to be taken back, which keeps long runs cheap.
MAIL = "A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:\G|(?<![{MAIL}]))[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Further spans: words with a digit or @, number groups, and assignments to a secret's name.
PROPOSED = {
    "word": r"(?:\G|(?<!\S))[^\s0-9@]*+[0-9@]\S*+",
    "number": r"[0-9](?:[\x20().-]{0,2}[0-9])++",
    "assigned": r"(?i)\b(?:password|passwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[^\s]++",
}
SECRET_NAMES = r"(?i)(password|passwd|token|secret|key)\W*$"
CONTACT_NAMES = r"(?i)(tel|phone|call|mail|contact|card|address)\W*$"
# A declared secret: a value of a dozen characters or more, or a cloud access key.
DECLARED = r"(?i)(password|passwd|token|secret|api[_-]?key)\W+[0-9a-z/+_-]{12,}|\bAKIA[0-9A-Z]{16}\b"
CONTEXT = 16


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    back = F.reverse(digits)

    def worth(i):
        x = (F.ascii(F.substr(back, i, F.lit(1))) - 48) * (2 - i % 2)
        return F.when(x > 9, x - 9).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def valid_span(kind: Column, found: Column) -> Column:
    """Whether a match of a fixed pattern counts: octets up to 255, digit counts, card checksum."""
    n = F.length(_digits(found))
    octets = F.forall(F.split(found, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", "").rlike("^(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))
    return (F.when(kind == "email", True).when(kind == "ip", octets)
            .when(kind == "card", F.when(n.between(12, 19), _passes_luhn(_digits(found))).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(False))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches in order as ``kind, nth, gap, found, before``; ``gap`` counts the characters since the last match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.zip_with(found, between, lambda f, b: F.struct(
        F.length(b).alias("gap"), f.alias("found"), F.right(b, F.lit(CONTEXT)).alias("before")))
    return F.transform(pairs, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), p.gap.alias("gap"), p.found.alias("found"), p.before.alias("before")))


def find_matches(docs: DataFrame) -> DataFrame:
    """Every row's ``row_id, doc_id, matches`` of the fixed patterns and the generators."""
    patterns = BASE | PROPOSED
    matches = F.concat(*[_matches(F.col("text"), kind, pattern) for kind, pattern in patterns.items()])
    df = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    worth_it = F.col("text").rlike("[0-9@]|(?i:password|passwd|token|secret|key)")
    return df.select("row_id", "doc_id", F.when(worth_it, matches).alias("matches"))


def placed_spans(found: DataFrame) -> DataFrame:
    """One row per match with its ``start`` and ``end``, which follow from the gaps before it."""
    so_far = W.partitionBy("row_id", "kind").orderBy("nth").rowsBetween(W.unboundedPreceding, 0)
    spans = found.select("row_id", F.inline("matches"))
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.length("found")).over(so_far))
    return spans.withColumn("start", F.col("end") - F.length("found")).drop("nth", "gap")


def _features() -> dict[str, Column]:
    """Format and context of a span as small integers."""
    found, n = F.col("found"), F.length("found")

    def share(kept):
        return F.floor(4 * F.length(F.regexp_replace(found, f"[^{kept}]", "")) / n)

    features = {
        "length": F.least(F.floor(F.log2(n)), F.lit(7)),
        "digits": share("0-9"), "upper": share("A-Z"), "lower": share("a-z"), "hex": share("0-9a-f"),
        "dots": F.least(n - F.length(F.replace(found, F.lit("."))), F.lit(4)),
        "at": found.contains("@"), "plus": found.startswith("+"), "equals": found.rlike("[=:]"),
        "secret": F.col("before").rlike(SECRET_NAMES), "contact": F.col("before").rlike(CONTACT_NAMES),
    }
    return {f"f_{name}": value.cast("int") for name, value in features.items()}


def fit_trees(x: np.ndarray, good: np.ndarray, bad: np.ndarray, rounds: int = 30, rate: float = 0.3) -> list:
    """Boosted trees of two levels on rows ``x`` with counts of good and bad spans.

    A tree is ``(feature, limit, below, above)``, where the last two are trees or
    the value of a leaf. Newton steps on the logistic loss.
    """
    margin = np.zeros(len(x))
    splits = [(f, v) for f in range(x.shape[1]) for v in np.unique(x[:, f])[:-1]]

    def grow(rows, slope, weight, depth):
        total, heavy = slope[rows].sum(), weight[rows].sum()
        best = (1e-6, None)
        for f, v in splits if depth else []:
            low = rows & (x[:, f] <= v)
            g, h = slope[low].sum(), weight[low].sum()
            if h > 0 and heavy - h > 0:
                gain = g * g / (h + 1) + (total - g) ** 2 / (heavy - h + 1) - total * total / (heavy + 1)
                best = max(best, (gain, (f, int(v))), key=lambda b: b[0])
        if best[1] is None:
            return float(rate * total / (heavy + 1))
        f, v = best[1]
        return f, v, grow(rows & (x[:, f] <= v), slope, weight, depth - 1), grow(rows & (x[:, f] > v), slope, weight, depth - 1)

    trees = []
    for _ in range(rounds if splits else 0):
        p = 1 / (1 + np.exp(-margin))
        trees.append(grow(np.ones(len(x), bool), good - (good + bad) * p, (good + bad) * p * (1 - p), 2))
        margin += tree_values(trees[-1], x)
    return trees


def tree_values(tree, x: np.ndarray) -> np.ndarray:
    """Value of a tree for each row."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, limit, below, above = tree
    return np.where(x[:, f] <= limit, tree_values(below, x), tree_values(above, x))


def _tree_column(tree, names: list[str]) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    f, limit, below, above = tree
    return F.when(F.col(names[f]) <= limit, _tree_column(below, names)).otherwise(_tree_column(above, names))


def _score(spans: DataFrame, precision: float) -> Column:
    """Whether the trees select a proposed span; learns from all of ``spans``."""
    names = [c for c in spans.columns if c.startswith("f_")]
    counts = spans.where("not fixed").groupBy(*names, (F.crc32("found") % 4 == 0).alias("held")).agg(
        F.sum(F.col("known").cast("long")).alias("good"), F.sum((~F.col("known")).cast("long")).alias("bad")).collect()
    if not counts:
        return F.lit(False)
    x = np.array([[row[c] for c in names] for row in counts])
    held, good, bad = (np.array([row[c] for row in counts]) for c in ("held", "good", "bad"))
    trees = fit_trees(x[~held], good[~held], bad[~held])
    if not trees:
        return F.lit(False)
    margin = sum(tree_values(t, x) for t in trees)
    judged = held if good[held].any() else np.ones(len(held), bool)
    limits = np.unique(margin[judged])[::-1]
    right = [good[judged & (margin >= m)].sum() / (good + bad)[judged & (margin >= m)].sum() for m in limits]
    passing = [m for m, r in zip(limits, right, strict=True) if r >= precision]
    if not passing:
        return F.lit(False)
    return reduce(lambda a, b: a + b, [_tree_column(t, names) for t in trees]) >= float(min(passing)) - 1e-9


def _apart(spans: DataFrame) -> DataFrame:
    """``row_id, start, end`` of spans that don't overlap, longer ones first."""
    # Spans that overlap, directly or through others, form one island.
    line = W.partitionBy("row_id").orderBy("start", "end", "kind")
    reach = F.max("end").over(line.rowsBetween(W.unboundedPreceding, -1))
    spans = spans.withColumn("first", (F.coalesce(reach, F.lit(-1)) <= F.col("start")).cast("int"))
    spans = spans.withColumn("island", F.sum("first").over(line.rowsBetween(W.unboundedPreceding, 0)))
    islands = spans.groupBy("row_id", "island").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("start") - F.col("end")).alias("size"), "start", "end"))).alias("all"))

    def add(kept, span):
        met = F.exists(kept, lambda k: (k.start < span.end) & (span.start < k.end))
        return F.when(met, kept).otherwise(F.concat(kept, F.array(span)))

    kept = F.aggregate("all", F.slice("all", 1, 1), add)
    return islands.select("row_id", F.inline(kept)).select("row_id", "start", "end")


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """Personal data of every row: ``row_id, doc_id, spans`` with ``kind, start, end`` by start, then kind.

    Places are code points, the end exclusive. Fixed kinds may overlap each other;
    spans of kind ``other`` are the trees' additions and overlap none. NULL and
    empty texts have no spans, repeated rows stay, other columns are ignored, and
    an empty table gives an empty result.
    """
    work = WorkTables(docs.sparkSession, "personal-data")
    found = work.keep(find_matches(docs), "found")
    spans = placed_spans(found).withColumn("fixed", F.col("kind").isin(*BASE))
    spans = spans.where(~F.col("fixed") | valid_span(F.col("kind"), F.col("found")))
    line = W.partitionBy("row_id").orderBy("start", "end", "kind").rowsBetween(W.unboundedPreceding, -1)
    back = W.partitionBy("row_id").orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(W.unboundedPreceding, -1)
    spans = spans.withColumns({"past": F.max(F.when(F.col("fixed"), F.col("end"))).over(line),
                               "ahead": F.min(F.when(F.col("fixed"), F.col("start"))).over(back)})
    meets_fixed = F.coalesce(F.col("past") > F.col("start"), F.lit(False)) | F.coalesce(F.col("ahead") < F.col("end"), F.lit(False))
    spans = spans.withColumn("meets_fixed", meets_fixed).drop("past", "ahead")
    declared = F.concat("before", "found").rlike(DECLARED)
    spans = work.keep(spans.withColumns(_features() | {"known": F.col("meets_fixed") | declared}).drop("before"), "spans")
    added = _apart(spans.where("not fixed and not meets_fixed").where(_score(spans, precision)))
    order = F.array_position(F.array(*map(F.lit, BASE)), F.col("kind"))
    chosen = spans.where("fixed").select("row_id", "start", order.alias("order"), "end", "kind").union(
        added.select("row_id", "start", F.lit(len(BASE) + 1).cast("long"), "end", F.lit("other")))
    listed = chosen.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("start", "order", "end", "kind"))).alias("spans"))
    return found.select("row_id", "doc_id").join(listed, "row_id", "left")


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of the ``documents`` table."""
    df = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(items):
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(kind):
        return F.size(F.filter(F.col("spans"), lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    df = df.withColumn("spans", F.coalesce("spans", F.array().cast(df.schema["spans"].dataType)))
    return df.select("doc_id", *map(of_kind, BASE), F.sha2(listed(F.filter("spans", lambda s: s.kind != "other")), 256).alias(
        "base_sha256"), listed(F.col("spans")).alias("spans"))
