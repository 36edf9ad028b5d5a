"""Find secrets, and the other parts of the credentials that they belong to. Built-in functions only.

Strong patterns are reported wherever they match. A user name, a host or a bare key is harmless or too common on its
own, so such a weak candidate is reported only if a complementary part lies close by in the same scope, that is,
in the same paragraph or ``[section]``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.llm import spans
from readloom.llm.documents import (
    deduplicate_by_id,
    materialize_join_keys,
    select_texts,
)
from readloom.storage import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of candidate. Its span is that of ``group``, which ends where the match does."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    is_strong: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_HOST = r"[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_BASE64 = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}{{0,87}}{needed})" for needed in ("[A-Z]", "[a-z]", "[0-9]")
)

RULES = (
    Rule(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
        True,
    ),
    Rule("access", "identifier", r"AKIA[A-Z0-9]{16,}", is_strong=True),
    Rule("hex", "secret", r"[0-9a-f]{24,}", is_strong=True),
    Rule(
        "account",
        "identifier",
        rf"(?i)(?:user(?:name)?|login|account|(?:client|app|key)_?id){_ASSIGNMENT}([\w.@-]+)",
        1,
    ),
    Rule("url_user", "identifier", r"://([\w.%-]+)(?=:[^\s/@]+@)", 1),
    Rule(
        "passphrase",
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd)?|pwd|pin|secret|key){_ASSIGNMENT}([^\s"',;]+)""",
        1,
        3,
    ),
    Rule("url_password", "secret", r"://[\w.%-]*:([^\s/@]+)(?=@)", 1),
    Rule(
        "opaque",
        "bare_key",
        rf"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}{{32,88}}+(?!{_BASE64})={{0,2}}",
    ),
    Rule("url_host", "endpoint", rf"://(?:[^\s/@]*@)?({_HOST})", 1),
    Rule(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z]+://)({_HOST})",
        1,
    ),
    Rule(
        "address",
        "endpoint",
        r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])(?::[0-9]{1,5})?",
    ),
)
# The pairs of roles that confirm each other.
COMPLEMENTARY_ROLES = (
    ("identifier", "secret"),
    ("identifier", "bare_key"),
    ("endpoint", "secret"),
)
_SCOPE_BOUNDARY = Rule("border", "border", r"\n(?:[\x20\t\r]*\n|\[[^\]\n]+\])")
_ALL_RULES = (*RULES, _SCOPE_BOUNDARY)


def _get_rule_attribute(attribute: str) -> Column:
    return F.lit([getattr(rule, attribute) for rule in _ALL_RULES])[F.col("rule")]


def _matches(number: int, rule: Rule) -> Column:
    """(rule, rank, advance, length, match_length) per match; ``advance`` leads from the previous end to its own."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def lengths(match: Column, rank: Column) -> Column:
        advance = (F.length(match["gap"]) + F.length(match["whole"])).alias("advance")
        length = F.length(match["value"]).alias("length")
        match_length = F.length(match["whole"]).alias("match_length")
        return F.struct(
            F.lit(number).alias("rule"),
            rank.alias("rank"),
            advance,
            length,
            match_length,
        )

    return F.when(
        F.col("text").rlike(rule.pattern), F.transform(found, lengths)
    ).otherwise(F.array())


def _find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, scope, rule, role, start, end, match_start) for all matches. Only lengths are shuffled, never text."""
    # Every strong match, and one part of every complementary pair, contains one of these.
    worth_scanning = "contains(text, ':') OR contains(text, '=') OR contains(text, 'AKIA') OR text RLIKE '[0-9a-f]{24}'"
    found = F.concat(
        *(_matches(number, rule) for number, rule in enumerate(_ALL_RULES))
    )
    matches = (
        select_texts(docs)
        .filter(worth_scanning)
        .select("doc_id", F.inline_outer(found))
        .filter("length IS NOT NULL")
    )
    is_first_of_span = F.col("rule") == F.min("rule").over(
        Window.partitionBy("doc_id", "start", "end")
    )
    return (
        matches.repartition("doc_id")
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("doc_id", "rule").orderBy("rank")),
        )
        .filter(F.col("length") >= _get_rule_attribute("min_length"))
        .withColumns(
            {
                "start": F.expr("end - length"),
                "match_start": F.expr("end - match_length"),
            }
        )
        .withColumn("role", _get_rule_attribute("role"))
        .withColumn(
            "scope",
            F.count_if(F.col("role") == "border").over(
                Window.partitionBy("doc_id").orderBy("start")
            ),
        )
        .withColumn("is_new", _get_rule_attribute("is_strong") | is_first_of_span)
        .filter("is_new AND role != 'border'")
        .select("doc_id", "scope", "rule", "role", "start", "end", "match_start")
    )


def _find_partners(candidates: DataFrame, reach: int) -> DataFrame:
    """The complementary parts of each candidate that has some, by an interval join on bins of the text.

    Matches of one rule never overlap, so a bin holds a bounded number of them however dense the text is.
    """
    size = reach + 1
    parts = candidates.selectExpr(
        "*",
        f"explode(sequence(greatest(start - {size}, 0) div {size}, (end + {reach}) div {size})) AS bin",
    )
    others = candidates.select(
        "doc_id",
        "scope",
        F.col("role").alias("other_role"),
        F.struct("start", "end", _get_rule_attribute("kind").alias("kind")).alias(
            "other"
        ),
        F.expr(
            f"explode(array_distinct(array(start div {size}, (end - 1) div {size}))) AS bin"
        ),
    )
    pairs = [
        " ".join(roles) for pair in COMPLEMENTARY_ROLES for roles in (pair, pair[::-1])
    ]
    return (
        parts.join(others, ["doc_id", "scope", "bin"])
        .filter(F.concat_ws(" ", "role", "other_role").isin(pairs))
        .filter(f"greatest(other.start - end, start - other.end) BETWEEN 0 AND {reach}")
        .groupBy("doc_id", "rule", "start")
        .agg(F.sort_array(F.collect_set("other")).alias("partners"))
    )


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """One row per finding: (doc_id, rule, kind, role, start, end, is_strong, partners, match_start).

    Places are in code points. The value runs from ``start``, the whole match with any keyword from ``match_start``.
    ``rule`` is the kind's place in ``RULES``. ``partners`` lists the complementary parts that are at most ``reach``
    code points away without overlapping the finding. Of candidates with the same span the strong ones count, or else
    that of the first rule. Null and empty texts and empty tables have no findings, other columns are ignored, and
    null or repeated ids are settled by ``one_row_per_id``.
    """
    candidates = materialize(_find_candidates(deduplicate_by_id(docs)), "candidates")
    return (
        candidates.join(
            _find_partners(candidates, reach), ["doc_id", "rule", "start"], "left"
        )
        .withColumns(
            {
                "kind": _get_rule_attribute("kind"),
                "is_strong": _get_rule_attribute("is_strong"),
            }
        )
        .filter("is_strong OR partners IS NOT NULL")
        .withColumn("partners", F.coalesce("partners", F.array()))
        .select(
            "doc_id",
            "rule",
            "kind",
            "role",
            "start",
            "end",
            "is_strong",
            "partners",
            "match_start",
        )
    )


def redact(
    docs: DataFrame, findings: DataFrame, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """All rows and columns of ``docs``, with one placeholder in the text for each set of overlapping findings.

    A column n_chars follows the new text. While the documents with findings are few, the others are not shuffled.
    """
    found = findings.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    found = materialize(
        found.withColumn("spans", spans.merged(F.col("spans"))), "findings"
    )
    ids = materialize_join_keys(found.select("doc_id"), "affected")
    clean, affected = (
        docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    joined = affected.select("doc_id", F.struct("*").alias("row")).join(found, "doc_id")
    row = F.col("row").withField(
        "text", spans.replace_spans(F.col("row.text"), F.col("spans"), placeholder)
    )
    redacted = joined.select(row.alias("row")).select("row.*")
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return clean.union(redacted)
