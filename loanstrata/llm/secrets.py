"""Detect and redact leaked credentials using only built-in DataFrame functions.

A credential consists of parts: an identifier, a secret and an endpoint. Some parts are conclusive on their own.
Others, such as a username or 40 random letters, are *weak*: they are reported only if a complementary part appears
nearby in the same scope. Scopes are delimited by blank lines, `[section]` lines and `---` lines.

The scan outputs only the matches. They are linked by a range join, binned by text offset, against the bounding
interval of each role's parts in a bin, so the cost stays linear even for a text made up entirely of credentials.
"""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm.rows import (
    with_shuffle_hint,
    pack_row,
    row_key,
    unpack_row,
    sanitize_text,
)
from loanstrata.sources.storage import materialize

# Maps each role to the roles it can be linked with.
COMPLEMENTARY_ROLES = {
    "identifier": ["secret"],
    "secret": ["identifier", "endpoint"],
    "endpoint": ["secret"],
}


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of credential part. Its matches are leftmost and non-overlapping.

    `value_group` is the capture group holding the value, and must end the match. Matches with a value shorter than
    `min_value` characters are dropped. If `hints` is set, only texts containing one of those substrings are searched.
    """

    name: str
    role: str
    pattern: str
    is_weak: bool = False
    value_group: int = 0
    min_value: int = 1
    hints: tuple[str, ...] = ()


def _assignment_rule(
    name: str, role: str, keys: str, value: str, min_value: int, is_weak: bool = True
) -> SecretRule:
    pattern = rf"""(?i)(?:{keys})["']?\x20*+[:=]\x20*+["']?({value})"""
    return SecretRule(
        name,
        role,
        pattern,
        is_weak,
        value_group=1,
        min_value=min_value,
        hints=("=", ":"),
    )


_SERVICES = "postgres(?:ql)?|mysql|mariadb|sqlserver|mongodb(?:[+]srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?|s3a?"
_BASE64 = "[A-Za-z0-9+/]"

BASE_SECRET_RULES = (
    _assignment_rule(
        "assign",
        "secret",
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        6,
        is_weak=False,
    ),
    SecretRule("access", "identifier", "AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    SecretRule("hex", "secret", "[0-9a-f]{24,}"),
)
SECRET_RULES = (
    *BASE_SECRET_RULES,
    SecretRule(
        "private_key",
        "secret",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        hints=("PRIVATE KEY",),
    ),
    SecretRule(
        "service_token",
        "secret",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_)[A-Za-z0-9_-]{20,}",
        hints=("_", "-"),
    ),
    SecretRule(
        "url_password",
        "secret",
        r"(?<=://)[^\s/:@]{1,64}:([^\s/@]{1,128})(?=@)",
        value_group=1,
        hints=("://",),
    ),
    SecretRule(
        "session_access",
        "identifier",
        r"\b(?:ASIA[A-Z0-9]{16}|AC[0-9a-f]{32})\b",
        True,
        hints=("ASIA", "AC"),
    ),
    _assignment_rule(
        "account",
        "identifier",
        "user(?:_?name)?|login|uid|(?:client|account|app|key)_?id",
        r"[\w.@+-]+",
        3,
    ),
    _assignment_rule(
        "weak_secret",
        "secret",
        "pass(?:word|wd|phrase)?|pwd|(?:access|secret)_?key",
        r"""[^\s"';,]+""",
        4,
    ),
    SecretRule(
        "random_key",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{40}})(?=\S{{0,39}}[A-Z])(?=\S{{0,39}}[a-z]){_BASE64}{{40}}(?!{_BASE64})",
        is_weak=True,
    ),
    SecretRule(
        "service_url",
        "endpoint",
        rf"""\b(?:(?:{_SERVICES})://|https?://api[.-])[^\s"'<>]+""",
        True,
        hints=("://",),
    ),
    _assignment_rule(
        "host", "endpoint", "host(?:name)?|server|endpoint", r"[\w.:/-]+", 4
    ),
)

_SCOPE_END = SecretRule(
    "scope_end", "", r"\n[ \t]*+(?:\[[^\]\n]{1,80}\]|-{3,}+)?[ \t\r]*+(?=\n)"
)
_FINDINGS_TYPE = "array<struct<start:long,rank:int,end:long,kind:string,role:string,is_linked:boolean,bytes:array<long>>>"


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    max_gap: int = 300,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and its `findings`, sorted by start offset and then by the order of `rules`.

    A finding has a `kind`, a `role`, a `start` and exclusive `end` in code points, and `bytes`, the UTF-8 byte
    range of its value. `is_linked` is true if a part with a complementary role is in the same scope, at most
    `max_gap` characters away. Unlinked weak parts are excluded.

    Null texts and texts with no findings get an empty list. Ids may be null or duplicated.
    """
    rows = docs.select(id_column, row_key(id_column, text_column)).toDF("id", "doc")
    scanned = rows.join(
        _compute_findings(docs, rules, max_gap, id_column, text_column), "doc", "left"
    )
    return scanned.select(
        "id", F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
    ).toDF(id_column, "findings")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    max_gap: int = 300,
    mask: str = "[REDACTED]",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows with every value detected by `scan_secrets` replaced by `mask`.

    Overlapping or adjacent values share one mask. Null texts and texts with no findings are unchanged.
    """
    findings = _compute_findings(docs, rules, max_gap, id_column, text_column)
    value_spans = findings.select("doc", F.explode("findings.bytes").alias("at"))
    doc_window = Window.partitionBy("doc").orderBy("at")
    prev_end = F.max(F.col("at")[1]).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(
        prev_end.isNull() | (prev_end < F.col("at")[0]),
        F.array(F.zeroifnull(prev_end), F.col("at")[0]),
    )
    gaps = value_spans.withColumn("gap", gap).groupBy("doc")
    gaps = gaps.agg(
        F.sort_array(F.collect_list("gap")).alias("gaps"),
        F.max(F.col("at")[1]).alias("last"),
    )

    def apply_mask(content: Column) -> Column:
        def extract_gap(bounds: Column) -> Column:
            return content.substr(
                (bounds[0] + 1).cast("int"), (bounds[1] - bounds[0]).cast("int")
            ).cast("string")

        return F.array_join(
            F.transform(
                F.array_append("gaps", F.array("last", F.length(content))), extract_gap
            ),
            mask,
        )

    text = F.col("row")[text_column]
    rows = pack_row(docs, doc=row_key(id_column, text_column)).join(
        with_shuffle_hint(gaps), "doc", "left"
    )
    redacted = F.transform(F.array(sanitize_text(text).cast("binary")), apply_mask)[0]
    return unpack_row(
        rows, {text_column: F.when(F.col("gaps").isNull(), text).otherwise(redacted)}
    )


def _compute_findings(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    max_gap: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Materialize one row for each `doc` that has `findings`."""
    if max_gap < 1:
        raise ValueError("reach must be at least 1")
    texts = repartition_small_scan(docs.select(id_column, text_column))
    texts = texts.select(
        row_key(id_column, text_column).alias("doc"),
        sanitize_text(text_column).alias("text"),
    )
    parts = _with_is_linked(
        materialize(_parts(texts, rules), "credential-parts"), max_gap
    )
    finding = F.struct(
        "start",
        "rank",
        "end",
        _rule_attribute(rules, "name").alias("kind"),
        "role",
        "is_linked",
        "bytes",
    )
    reported = parts.filter(F.col("is_linked") | ~_rule_attribute(rules, "is_weak"))
    return materialize(
        reported.groupBy("doc").agg(
            F.sort_array(F.collect_list(finding)).alias("findings")
        ),
        "findings",
    )


def _rule_attribute(rules: Sequence[SecretRule], attribute: str) -> Column:
    return F.get(F.lit([getattr(rule, attribute) for rule in rules]), F.col("rank"))


def _match_lengths(kind: SecretRule) -> Column:
    """Return the lengths of each match in `text`, its value and the preceding gap, or null if nothing matches."""
    text, pattern = F.col("text"), F.lit(kind.pattern)

    def measure_match(match: Column, index: Column) -> Column:
        gap_and_match = F.concat(match["gap"], match["whole"])
        return F.struct(
            index.alias("place"),
            F.length(gap_and_match).alias("step_chars"),
            F.octet_length(gap_and_match).alias("step_bytes"),
            F.length(match["whole"]).alias("chars"),
            F.length(match["value"]).alias("value_chars"),
            F.octet_length(match["value"]).alias("value_bytes"),
        )

    matches = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, kind.value_group).alias("value"),
    )
    passes_prefilter = functools.reduce(
        operator.or_, map(text.contains, kind.hints), F.lit(not kind.hints)
    )
    return F.when(
        passes_prefilter & text.rlike(kind.pattern), F.transform(matches, measure_match)
    )


def _parts(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per match, with its offsets and scope. Offsets are running sums of gap and match lengths."""
    # The explode stops the optimiser from inlining the regex searches into the filter, which would run them twice.
    scanned = texts.select(
        "doc",
        "text",
        F.explode(F.array(F.array(*map(_match_lengths, rules)))).alias("found"),
    )
    scanned = scanned.filter(F.exists("found", lambda matches: matches.isNotNull()))
    by_rule = scanned.select(
        "doc",
        F.posexplode(F.array_append("found", _match_lengths(_SCOPE_END))).alias(
            "rank", "matches"
        ),
    )
    matches = (
        by_rule.select("doc", "rank", F.inline("matches"))
        .dropna()
        .repartition("doc")
        .distinct()
    )

    rule_window = Window.partitionBy("doc", "rank").orderBy("place")
    end = F.sum("step_chars").over(rule_window)
    end_byte = F.sum("step_bytes").over(rule_window)
    with_offsets = matches.withColumns(
        {
            "start": end - F.col("chars"),
            "end": end,
            "bytes": F.array(end_byte - F.col("value_bytes"), end_byte),
        }
    )
    scope = F.count_if(F.col("rank") == len(rules)).over(
        Window.partitionBy("doc").orderBy("start")
    )
    parts = with_offsets.withColumn("scope", scope).filter(
        F.col("value_chars") >= _rule_attribute(rules, "min_value")
    )
    return parts.select(
        "doc",
        "scope",
        "rank",
        "start",
        "end",
        "bytes",
        _rule_attribute(rules, "role").alias("role"),
    )


def _with_is_linked(parts: DataFrame, max_gap: int) -> DataFrame:
    """Add `is_linked` using a binned range join.

    A part's search range is wider than a bin, so it covers at least one end of every bin it overlaps.
    It therefore overlaps the bounding interval of a bin's parts if and only if it overlaps one of those parts.
    """

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(F.sequence(F.floor(lower / max_gap), F.floor(upper / max_gap)))

    start, end = F.col("start"), F.col("end")
    linked_roles = F.create_map(
        *[F.lit(item) for entry in COMPLEMENTARY_ROLES.items() for item in entry]
    )[F.col("role")]
    bin_bounds = (
        parts.withColumn("cell", explode_bins(start, end))
        .withColumn("role", F.explode(linked_roles))
        .groupBy("doc", "scope", "cell", "role")
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    is_near = (F.col("first") <= end + max_gap) & (F.col("last") >= start - max_gap)
    return (
        parts.withColumn("cell", explode_bins(start - max_gap, end + max_gap))
        .join(bin_bounds, ["doc", "scope", "cell", "role"], "left")
        .groupBy(*parts.columns)
        .agg((F.count_if(is_near) > 0).alias("is_linked"))
    )
