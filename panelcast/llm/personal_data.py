"""Find and mask personal data: weak labelers, reliabilities by expectation-maximisation, a span classifier.

Regular expressions propose spans. Three labelers vote on each: the form of the
span itself, a gazetteer, and the words around it. No span is labelled by hand;
expectation-maximisation over the counts of vote patterns estimates how far each
labeler can be trusted, and a logistic classifier is trained on the resulting
probabilities. Base spans, whose form alone proves them, always stay.

The data is handled by column functions and aggregates. Only the vote patterns
reach the driver: at most 2 * 3 ** 3 per kind of span, whatever the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored, whole_text
from panelcast.llm.spans import Rule, count_kind, find_spans, listed


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _card(hit: Column) -> Column:
    digits = _digits(hit)
    return F.char_length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _account(hit: Column) -> Column:
    """Whether an account number's check digits are right: moved to its end, with A as 10, it leaves 1 divided by 97."""
    said = F.regexp_replace(hit, r"\x20", "")
    turned = F.concat(F.substr(said, F.lit(5)), F.substring(said, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return F.when(sign == "", rest).otherwise((rest * F.when(value > 9, 100).otherwise(10) + value) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LOCAL = "[A-Za-z0-9._%+-]"

# A search goes on where the last match ended (\G) or at the start of a run: a
# match that fails from there fails from every later place in the run as well.
BASE_RULES = (
    Rule("email", rf"(?={_LOCAL})(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", holds="@"),
    Rule("ip", r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda hit: hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.char_length(_digits(hit)).between(8, 15), "+"),
)
# Forms that may or may not be personal data; the classifier decides.
MAYBE_RULES = (
    Rule("local_phone", r"(?=[(0-9])(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"),
    Rule("national_id", r"(?=[0-9]{3}-)(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    Rule("account", r"(?=[A-Z]{2}[0-9])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:[A-Z0-9]{1,3}|\x20[A-Z0-9]{0,2}[0-9])?+(?![A-Za-z0-9])", _account),
    Rule("person", r"(?=[MDPHFS][a-z]{1,3}[.\x20])(?<![\p{L}])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.?\x20\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++)?+"),
)
RULES = BASE_RULES + MAYBE_RULES

# Known beginnings and endings of real values: mail domains, card issuers, dialling codes, account countries, names.
GAZETTEER = (
    r"(?i)\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$|^(?:4|5[1-5]|2[2-7]|3[47]|6)[0-9\x20-]{14,}$"
    r"|^\+(?:1|7|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^(?:DE|FR|ES|GB|IT|NL|BE|AT|CH)[0-9]{2}"
    r"|\x20(?:Anna|Maria|John|James|Mary|Peter|Hans|Jean|Pierre|Carlos|Juan|Smith|Miller|Martin|Garcia)\b"
)
# Words before a span that speak for personal data, and those that speak against it.
CUES_FOR = r"(?i)\b(?:mail|e-mail|contact|call|phone|tel|mobile|fax|card|visa|account|iban|ssn|born|name|dear|host|address|from)\b\P{L}*$"
CUES_AGAINST = r"(?i)\b(?:version|order|invoice|isbn|issn|doi|serial|part|item|no|nr|figure|section|chapter)\b\P{L}*$"
CONTEXT = 24  # code points before a span that the context labeler reads

VOTES = ("form", "gazetteer", "context")


def propose_spans(text: str | Column) -> Column:
    """Candidate spans of a text column, each with its votes: 1 for, -1 against, 0 silent."""
    text = F.col(text) if isinstance(text, str) else text

    def voted(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
        after = F.substring(text, span["stop"] + 1, F.lit(1))
        free = before.rlike(r"(?:^|[\s(<\[:;,\"'])$") & after.rlike(r"^(?:$|[\s)>\].:;,!?\"'])")
        context = F.when(before.rlike(CUES_FOR), 1).when(before.rlike(CUES_AGAINST), -1).otherwise(0)
        return F.struct(
            *[span[name].alias(name) for name in ("rank", "start", "stop", "kind", "hit")],
            F.when(free, 1).otherwise(-1).alias("form"),
            F.when(span["hit"].rlike(GAZETTEER), 1).otherwise(0).alias("gazetteer"),
            context.alias("context"),
        )

    return F.transform(find_spans(text, RULES), voted)


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _posteriors(patterns: Sequence, rounds: int = 50) -> list[float]:
    """Expectation-maximisation: the probability that each vote pattern marks personal data.

    Every labeler has, for true and for false spans, its own distribution over
    votes; base kinds are known to be true and anchor the estimate.
    """
    truth = [0.99 if p["base"] else _sigmoid(sum(p[v] for v in VOTES)) for p in patterns]
    for _ in range(rounds):
        total = [1.0 + sum(p["n"] * (t if side else 1 - t) for p, t in zip(patterns, truth)) for side in (0, 1)]
        odds = {}
        for vote in VOTES:
            for value in (-1, 0, 1):
                share = [
                    (1 / 3 + sum(p["n"] * (t if side else 1 - t) for p, t in zip(patterns, truth) if p[vote] == value))
                    / total[side]
                    for side in (0, 1)
                ]
                odds[vote, value] = math.log(share[1] / share[0])
        # Prior odds stay even: base spans say nothing about how common the doubtful ones are.
        truth = [0.99 if p["base"] else _sigmoid(sum(odds[v, p[v]] for v in VOTES)) for p in patterns]
    return truth


def _features(pattern: dict) -> list[str]:
    return ["always", f"kind={pattern['kind']}", *[f"{v}={pattern[v]}" for v in VOTES]]


def train(candidates: DataFrame, column: str = "candidates", steps: int = 400) -> dict[str, float]:
    """Weights of the span classifier, from the votes of all candidate spans."""
    span = candidates.select(F.explode(column).alias("s")).select("s.*")
    patterns = [
        row.asDict() | {"base": row["rank"] < len(BASE_RULES)}
        for row in span.groupBy("rank", "kind", *VOTES).agg(F.count("*").alias("n")).orderBy("rank", *VOTES).collect()
    ]
    truth = _posteriors(patterns)
    weights = dict.fromkeys((f for p in patterns for f in _features(p)), 0.0)
    # Logarithmic counts: a kind with millions of spans doesn't silence the others.
    mass = [math.log1p(p["n"]) for p in patterns]
    for _ in range(steps):
        slope = {name: 0.01 * w for name, w in weights.items()}
        for p, t, m in zip(patterns, truth, mass):
            miss = m * (_sigmoid(sum(weights[f] for f in _features(p))) - t)
            for f in _features(p):
                slope[f] += miss
        for f in weights:
            weights[f] -= 0.5 * slope[f] / max(sum(mass), 1.0)
    return weights


def accepted(candidates: Column, weights: dict[str, float], threshold: float = 0.5) -> Column:
    """The candidates that are base spans or that the classifier accepts."""
    cut = math.log(threshold / (1 - threshold))

    def score(span: Column) -> Column:
        total = F.lit(weights.get("always", 0.0))
        for name, weight in weights.items():
            field, _, value = name.partition("=")
            if value:
                total = total + F.when(span[field].cast("string") == value, weight).otherwise(0.0)
        return total

    return F.filter(candidates, lambda s: (s["rank"] < len(BASE_RULES)) | (score(s) >= cut))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))
    )

    def put(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        said = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= state["at"], F.array_append(state["parts"], said)).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.concat_ws("", state["parts"]), F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, put, rest)).otherwise(text)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input's columns with an array ``personal_data`` of accepted spans, for every row.

    Null and empty texts have none. Repeated rows are judged each for itself,
    and an empty table gives an empty table. An input column of the new name is
    replaced.
    """
    rows = docs.withColumn("personal_data", propose_spans(whole_text(text)))
    rows = stored(rows, "personal-data")
    weights = train(rows, "personal_data")
    return rows.withColumn("personal_data", accepted(F.col("personal_data"), weights))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input with personal data in its texts replaced by ``[KIND]``; a null text stays null."""
    found = find_personal_data(docs, text)
    return found.withColumn(text, masked(F.col(text), F.col("personal_data"))).drop("personal_data")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = stored(docs.select("doc_id", propose_spans(whole_text()).alias("found")), "personal-data")
    spans = found.select("doc_id", accepted(F.col("found"), train(found, "found")).alias("spans"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return spans.select(
        "doc_id",
        *[count_kind(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
