"""Scan texts for secrets through an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query over trigrams
that every match must contain. The index lists, for those trigrams, the
documents that hold them; intersecting the lists leaves the candidates that the
regular expression then verifies. A rule without mandatory trigrams scans every
text. Everything on the data runs as column functions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from re import _constants as C
from re import _parser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, whole_text
from panelcast.llm.spans import Rule, count_kind, find_spans, listed

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", _ASSIGN, lambda hit: F.char_length(F.regexp_extract(hit, _ASSIGN, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]++", lambda hit: F.char_length(hit) >= 18),
    Rule("hex", r"[0-9a-f]{16,}+"),
)
# Further credentials with a recognizable form.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    Rule("url_login", r"://[A-Za-z0-9._-]++:[^\s:@/]{3,}+@"),
)
RULES = BASE_RULES + MORE_RULES

_GAP = "\0"  # stands for text that isn't known
_MOST_FORMS = 256


def _forms(parsed: Sequence) -> list[str]:
    """The texts that a parsed expression can match, with unknown parts as gaps."""
    forms = [""]
    for what, arg in parsed:
        if what is C.LITERAL:
            parts = [chr(arg).lower()]
        elif what is C.BRANCH:
            parts = [form for branch in arg[1] for form in _forms(branch)]
        elif what is C.SUBPATTERN:
            parts = _forms(arg[-1])
        elif what in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT):
            least, most, body = arg
            inner = _forms(body)
            if least:
                parts = inner if most == 1 else [form + _GAP for form in inner]
            else:
                parts = ["", *inner] if most == 1 and _GAP not in "".join(inner) else [_GAP]
        else:
            parts = [_GAP]
        forms = list(dict.fromkeys(a + b for a in forms for b in parts))
        if len(forms) > _MOST_FORMS:  # too many to tell apart: nothing is known about them
            forms = [_GAP]
    return forms


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Lower-case trigrams of which every match holds at least one whole set.

    None if some match may hold no known trigram; the rule must then scan all texts.
    """
    clauses = [
        {part[i : i + 3] for part in form.split(_GAP) for i in range(len(part) - 2)}
        for form in _forms(_parser.parse(pattern))
    ]
    return clauses if all(clauses) else None


def trigram_index(docs: DataFrame, trigrams: Sequence[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (trigram, key): which documents hold which of the given lower-case trigrams."""
    low = docs.select(F.col(key).alias("key"), F.lower(whole_text(text)).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("key", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per document key, the ranks of the indexed rules that its trigrams allow."""
    clauses = [
        (rank, number, trigram, len(clause))
        for rank, rule in enumerate(rules)
        for number, clause in enumerate(trigram_query(rule.pattern) or ())
        for trigram in sorted(clause)
    ]
    # As long as the rules are: a few hundred rows, whatever the data.
    asked = postings.sparkSession.createDataFrame(clauses, "rank int, clause int, trigram string, needed int")
    return (
        postings.distinct()
        .join(F.broadcast(asked), "trigram")
        .groupBy("key", "rank", "clause")
        .agg(F.count("*").alias("held"), F.first("needed").alias("needed"))
        .where("held = needed")
        .groupBy("key")
        .agg(F.collect_set("rank").alias("ranks"))
    )


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key and the array ``spans`` (see ``spans.py``).

    Null and empty texts have no spans. A null key joins nothing in the index,
    so such rows are verified by every rule. Rows that repeat a key share its
    candidates and are verified each for itself.
    """
    indexed = {rank for rank, rule in enumerate(rules) if trigram_query(rule.pattern)}
    trigrams = sorted({t for rank in indexed for clause in trigram_query(rules[rank].pattern) for t in clause})
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("whole"))
    if indexed:
        found = candidates(trigram_index(docs, trigrams, key, text), rules)
        rows = rows.join(found, "key", "left")
    else:
        rows = rows.withColumn("ranks", F.lit(None).cast("array<int>"))

    def wanted(rank: int):
        if rank not in indexed:
            return F.lit(True)
        return F.col("key").isNull() | F.coalesce(F.array_contains("ranks", rank), F.lit(False))

    return rows.select(F.col("key").alias(key), find_spans(F.col("whole"), rules, wanted).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base spans, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(listed(base, by_start=True), 256).alias("base_sha256"),
        listed(F.col("spans"), by_start=True).alias("spans"),
    )
