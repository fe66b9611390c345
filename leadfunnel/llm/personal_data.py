"""Personal data by weak supervision.

Patterns propose spans.  Three labelers vote on each: the pattern's own checks, a gazetteer of
number ranges and domains, and the words around the span.  Expectation-maximisation over the
counts of vote combinations estimates how reliable each labeler is.  The labels it gives train
a logistic regression, which decides on the spans that the strict patterns don't settle.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.session import store

#: Kinds found by strict patterns alone, and kinds that the classifier decides on.
STRICT = ("email", "ip", "card", "phone")
LOOSE = ("number", "address")

#: Kind, quick test of a text, and pattern.  A span can begin only where a run of its characters
#: begins or the last match ended, which finds the same leftmost matches in linear time.
PATTERNS = [
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    ("number", r"[0-9][ .-][0-9]{4}", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}(?![0-9.-])"),
    ("address", r"(?i)[\[( ]at[\]) ]", r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,64} ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{2,63} ?(?:\(dot\)|\[dot\]| dot ) ?[a-z]{2,10}(?![a-z0-9])"),
]

#: Words just before a span that speak for and against personal data.
FOR = r"(?i)\b(?:e-?mail|mail|contact|phone|tel|telephone|call|mobile|fax|reach|card|visa|ssn|write to)\b\W*(?:\w+\W+)?$"
AGAINST = r"(?i)\b(?:order|invoice|isbn|issn|version|part|model|serial|item|figure|page|price|total)\b\W*(?:\w+\W+)?$"
#: Ranges in use: mail domains, calling codes and card issuers, area codes.
RANGES = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0+\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "number": r"^\(?[2-9][0-9]{2}",
    "address": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
}
VOTES = ("checks", "ranges", "context")
CONTEXT = 40


def matches(text: Column, kind: str, test: str, pattern: str) -> Column:
    """An array with each match of ``pattern``: the length of the gap before it, and its surroundings."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    entries = F.transform(
        F.arrays_zip(gaps.alias("gap"), found.alias("match")),
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.length(x["gap"]).alias("gap"),
            x["match"].alias("match"),
            F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
        ),
    )
    return F.when(text.rlike(test), F.filter(entries, lambda x: x["match"].isNotNull()))


def holds(kind: Column, match: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    digits = F.translate(match, "+-(). ", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return (
        F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def candidate_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end, checks, ranges, context): every match in the whole texts, with votes.

    A vote is 1 for personal data, 0 against, and -1 for none.  Offsets count code points.
    """
    text = F.col("text")
    found = F.flatten(F.array_compact(F.array(*[matches(text, *pattern) for pattern in PATTERNS])))
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    spans = rows.where(F.size("found") > 0).select("doc_id", "row", F.posexplode("found").alias("at", "x")).select("doc_id", "row", "at", "x.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    kind, match = F.col("kind"), F.col("match")
    in_range = F.lit(False)
    for name, pattern in RANGES.items():
        in_range = F.when(kind == name, match.rlike(pattern)).otherwise(in_range)
    return (
        spans.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("match"))
        .select(
            "doc_id",
            "row",
            "kind",
            "start",
            "end",
            F.when(kind.isin(*LOOSE), -1).otherwise(holds(kind, match).cast("int")).alias("checks"),
            in_range.cast("int").alias("ranges"),
            F.when(F.col("before").rlike(FOR), 1).when(F.col("before").rlike(AGAINST), 0).otherwise(-1).alias("context"),
        )
    )


def label_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of personal data for each combination of votes, by expectation-maximisation.

    Each labeler has its own rates of voting 1, 0 or not at all on spans of either class.  A span
    starts out with the share of its votes that are in favour.
    """
    belief = {votes: (1 + sum(v == 1 for v in votes)) / (2 + sum(v >= 0 for v in votes)) for votes in counts}
    for _ in range(rounds):
        weight = {votes: (n * (1 - belief[votes]), n * belief[votes]) for votes, n in counts.items()}
        total = [sum(w[side] for w in weight.values()) + 1 for side in (0, 1)]
        rate = {
            (labeler, vote, side): (sum(w[side] for votes, w in weight.items() if votes[labeler] == vote) + 1) / (total[side] + 2)
            for labeler, vote, side in product(range(len(VOTES)), (-1, 0, 1), (0, 1))
        }
        for votes in counts:
            odds = list(total)
            for side in (0, 1):
                for labeler, vote in enumerate(votes):
                    odds[side] *= rate[labeler, vote, side]
            belief[votes] = odds[1] / (odds[0] + odds[1])
    return belief


def train_classifier(candidates: DataFrame) -> Column:
    """The probability that a row of ``candidates`` is personal data, as a column expression.

    Both the labels and the regression are fitted on counts of all candidates by kind and votes,
    of which there are at most 162.
    """
    patterns = store(candidates.groupBy("kind", *VOTES).agg(F.count("*").alias("n")), "vote-counts")
    counts: dict[tuple[int, ...], int] = {}
    for row in patterns.collect():
        votes = tuple(row[name] for name in VOTES)
        counts[votes] = counts.get(votes, 0) + row["n"]
    belief = label_votes(counts)
    key = F.concat_ws(" ", *VOTES)
    label = F.create_map(*[F.lit(x) for votes, p in belief.items() for x in (" ".join(map(str, votes)), p)])[key]
    features = {f"{name}_{vote}": (F.col(name) == vote).cast("double") for name in VOTES for vote in (0, 1)}
    features |= {kind: (F.col("kind") == kind).cast("double") for kind in LOOSE}
    rows = patterns.withColumns(features).withColumn("p", label)
    rows = rows.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    rows = rows.withColumn("weight", F.col("n") * F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p")))
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    score = F.lit(float(model.intercept))
    for column, coefficient in zip(features.values(), model.coefficients, strict=True):
        score = score + column * float(coefficient)
    return 1 / (1 + F.exp(-score))


def personal_data(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, kind, start, end, probability) of the personal data in each text.

    Strict kinds (email, ip, card, phone) are kept when they pass their checks, with probability
    1.  Loose kinds (number, address) are kept where the trained classifier gives at least
    ``least`` and no strict span overlaps them.  Null and empty texts have none.
    """
    candidates = store(candidate_spans(documents), "personal-data-candidates")
    strict = F.col("checks") == 1
    by_start = Window.partitionBy("row").orderBy("start", "end")
    before = F.max(F.when(strict, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(strict, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    probability = F.lit(0.0) if candidates.isEmpty() else train_classifier(candidates)
    return (
        candidates.withColumn("free", free)
        .withColumn("probability", F.when(strict, 1.0).otherwise(probability))
        .where(strict | (F.col("kind").isin(*LOOSE) & F.col("free") & (F.col("probability") >= least)))
        .select("doc_id", "kind", "start", "end", "probability")
    )
