"""Personal data in texts, found by weak supervision.

E-mail addresses, IP addresses, payment card and international phone numbers are found by
exact rules. For other numbers and for names, labelers that are each often wrong vote:
shapes (regex), cue words and titles (gazetteer), and what stands around a candidate
(context). Expectation-maximisation over the votes estimates how reliable each labeler is;
a logistic classifier of span features, trained on the outcome, decides on each candidate.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnwise.llm.spans import apart_from, find_spans, in_order
from churnwise.llm.texts import bind, id_and_text
from churnwise.sources.tables import materialize

LOCAL = "A-Za-z0-9._%+-"
#: Kinds in report order. Repetition is possessive and a match starts where its run of
#: characters starts, so that long runs cost linear time.
EMAIL = rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Candidates for further spans: grouped numbers, and names after a title.
NUMBER = r"(?<![\w.+/-])[0-9]{2,5}(?:[\x20./-][0-9]{2,5}){1,4}+(?![\w/-])"
NAME = r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
#: Words that announce personal data.
CUES = (
    r"(?i)\b(?:tel|phone|telephone|mobile|fax|call|ssn|passport|iban|born|birth|name|contact|telefon|geboren"
    r"|appelez|naissance|teléfono|nacimiento)\b[^\n]{0,12}$"
)
CONTEXT = 40

SPAN_FEATURES = ("bias", "is_name", "groups", "digits", "cued", "labelled")
VOTES = ("shape", "gazetteer", "context")


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Checksum of payment cards: every second digit from the right counts double."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.lit(2) * d.cast("int") - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def exact_spans(text: Column) -> Column:
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return in_order(
        find_spans(text, EMAIL, "email", 0),
        F.filter(find_spans(text, IP, "ip", 1), lambda s: s["match"].rlike(rf"^{small}\.{small}\.{small}\.{small}$")),
        F.filter(find_spans(text, CARD, "card", 2), lambda s: passes_luhn(digits_of(s["match"]))),
        F.filter(find_spans(text, PHONE, "phone", 3), lambda s: F.length(digits_of(s["match"])).between(10, 15)),
    )


def with_votes(text: Column, span: Column) -> Column:
    """The span with its features and the labelers' votes (1: personal, -1: not, 0: abstains)."""
    before = text.substr(F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    after = text.substr(span["end"] + 1, F.lit(8))
    is_name = span["kind"] == "name"
    groups, digits = F.size(F.split(span["match"], "[\\x20./-]")), F.length(digits_of(span["match"]))
    cued, labelled = before.rlike(CUES), before.rlike("[:=#]\\s?$")
    dated = span["match"].rlike(r"^(?:[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])$")
    numbered = span["match"].rlike(r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[\x20/-][0-9\x20-]{5,}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})$")

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        span["rank"].alias("rank"),
        span["kind"].alias("kind"),
        span["match"].alias("match"),
        F.array(F.lit(1), is_name.cast("int"), F.least(groups, F.lit(5)), F.least(digits, F.lit(16)), cued.cast("int"), labelled.cast("int")).alias("features"),
        F.array(
            vote(is_name | numbered, ~is_name & ~numbered & (dated | (digits < 7))),
            vote(is_name | cued, F.lit(False)),
            vote(labelled | (cued & ~dated), after.rlike(r"^\s?(?:%|€|\$|kg|km|m\b|°)") | ~(cued | labelled | is_name)),
        ).alias("votes"),
    )


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    Votes are taken as independent given the truth. The start is a majority vote, and every
    count is smoothed by one.
    """
    belief = {v: 1 / (1 + math.exp(-2.0 * sum(v))) for v, _ in patterns}
    for _ in range(rounds):
        mass = [1.0, 1.0]
        seen: dict[tuple[int, int, int], float] = {}
        for votes, count in patterns:
            for truth, share in ((1, belief[votes]), (0, 1 - belief[votes])):
                mass[truth] += count * share
                for labeler, vote in enumerate(votes):
                    seen[labeler, vote, truth] = seen.get((labeler, vote, truth), 1.0) + count * share
        for votes, _ in patterns:
            log = [math.log(mass[truth] / sum(mass)) for truth in (0, 1)]
            for truth in (0, 1):
                log[truth] += sum(math.log(seen.get((i, v, truth), 1.0) / (mass[truth] + 2)) for i, v in enumerate(votes))
            belief[votes] = 1 / (1 + math.exp(min(max(log[0] - log[1], -500), 500)))
    return belief


def train(candidates: DataFrame) -> list[float]:
    """Coefficients of the span classifier; all candidates count, summed up by features and votes.

    The driver receives one row per combination of features and votes, of which there are at
    most 2 * 5 * 17 * 2 * 2 * 27, whatever the size of the corpus.
    """
    table = [
        (tuple(r["features"]), tuple(r["votes"]), r["count"])
        for r in candidates.groupBy("features", "votes").count().collect()
    ]
    if not table:
        return [-1.0] + [0.0] * (len(SPAN_FEATURES) - 1)
    counts: dict[tuple[int, ...], int] = {}
    for _, votes, count in table:
        counts[votes] = counts.get(votes, 0) + count
    belief = estimate(sorted(counts.items()))
    rows = [
        Row(label=float(label), weight=count * share + 1e-6, features=Vectors.dense(features[1:]))
        for features, votes, count in table
        for label, share in ((1, belief[votes]), (0, 1 - belief[votes]))
    ]
    fitted = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(candidates.sparkSession.createDataFrame(rows))
    return [float(fitted.intercept), *map(float, fitted.coefficients)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: the id, `base` (exact rules: email, ip, card, phone) and
    `spans` (those and the spans of kind number and name that the classifier accepts), both
    ordered arrays of structs. A null or empty text has none.
    """
    rows = id_and_text(docs, id_col, text_col)
    text = F.col("text")
    more = F.concat(find_spans(text, NUMBER, "number", 4), find_spans(text, NAME, "name", 5))
    found = rows.select("id", "text", exact_spans(text).alias("base"), more.alias("more")).select(
        "id", "base", F.transform(apart_from(F.col("more"), F.col("base")), lambda s: with_votes(text, s)).alias("more")
    )
    found = materialize(found, "personal-data")
    weights = train(found.select(F.explode("more").alias("s")).select("s.features", "s.votes"))

    def accepted(span: Column) -> Column:
        return sum((F.lit(w) * span["features"][i] for i, w in enumerate(weights)), F.lit(0.0)) > 0

    plain = F.transform(
        F.filter("more", accepted), lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "rank", "kind", "match")])
    )
    return found.select(F.col("id").alias(id_col), "base", bind(plain, lambda p: in_order(F.col("base"), p)).alias("spans"))
