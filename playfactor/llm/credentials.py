"""Detect and redact credentials, including multi-part ones, using only DataFrame operations.

Strong candidates are always reported. Weak candidates, such as a short password, a username or a
server address, are harmless in isolation. They are reported only if an interval join finds a
complementary candidate nearby in the same scope (a paragraph or a config file section).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playfactor.llm.columns import (
    bind_once,
    null_safe_join,
    null_to_empty,
    row_identity,
    row_identity_keys,
)
from playfactor.llm.scratch import ScratchDirectory
from playfactor.llm.spans import collect_spans, merge_spans
from playfactor.runtime import checkpoint, broadcast_if_small


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule: the group that ends a ``pattern`` match is a candidate if it matches ``form``."""

    name: str
    pattern: str
    form: str = ""
    is_strong: bool = False
    is_secret: bool = True


_ASSIGN_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_PATTERN = rf"(?i)(?:user(?:_?name|[_ ]?id)?|login|client_?id|account_?name){_ASSIGN_OPERATOR}([\w@.+-]{{3,}})"
_SCHEMES = "https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?"
_ENDPOINT_PATTERN = rf"""(?i)(?:(?:{_SCHEMES})://|(?:host|server|endpoint){_ASSIGN_OPERATOR})([^\s"'<>,;]+)"""

CREDENTIAL_PATTERNS = (
    CredentialPattern("assign", _ASSIGNMENT_PATTERN, "^.{12}", is_strong=True),
    CredentialPattern("access", "(AKIA[A-Z0-9]{14,})", is_strong=True),
    CredentialPattern("hex", "([0-9a-f]{16,})", is_strong=True),
    CredentialPattern("short_secret", _ASSIGNMENT_PATTERN, "^.{4}"),
    CredentialPattern("url_password", r"://[^\s:/@]*:([^\s/@]+)(?=@)"),
    CredentialPattern(
        "bare_key",
        "(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{32,})",
        "^(?=.*[A-Z])(?=.*[a-z]).*[0-9]",
    ),
    CredentialPattern("account", _ACCOUNT_PATTERN, is_secret=False),
    CredentialPattern("endpoint", _ENDPOINT_PATTERN, is_secret=False),
)

# Maps each kind of secret to the kinds that identify its account or endpoint.
COMPLEMENTARY_KINDS = {
    "assign": ("access", "account", "endpoint"),
    "short_secret": ("access", "account", "endpoint"),
    "url_password": ("endpoint",),
    "bare_key": ("access", "account"),
}

_SCOPE_BOUNDARY = CredentialPattern("border", r"(\n)(?=[ \t\r]*[\n\[])")


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Scan for credentials and return ``doc_id``, ``text_hash`` and ``findings`` per input row.

    A finding covers the value only, excluding its keyword prefix. It has a ``kind``, a ``start`` and
    an exclusive ``end`` in code points. ``partner`` is the start of the nearest complementary
    candidate within ``reach`` code points, with ties going to the earlier one. ``match_start`` is
    the start of the full match, including the keyword. Each pattern's matches are leftmost and
    non-overlapping. Findings are sorted by start, then in ``CREDENTIAL_PATTERNS`` order, and never
    contain the matched text.

    Null text is treated as empty. Rows are scanned independently, even with duplicate or null ids.
    Extra columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    with ScratchDirectory(docs.sparkSession) as scratch:
        scanned = docs.select(
            row_identity().alias("origin"), _extract_all_matches().alias("matches")
        )
        matches = scanned.select(
            "origin", posexplode_outer("matches").alias("number", "match")
        )
        matches = scratch.table(matches.select("origin.*", "number", "match.*"))
        candidates = scratch.table(_locate_candidates(matches))

        is_strong = col("kind").isin(
            [rule.name for rule in CREDENTIAL_PATTERNS if rule.is_strong]
        )
        paired = candidates.join(
            _find_nearby_pairs(candidates, reach), ["row", "number"], "left"
        )
        precedence = array_position(
            lit([rule.name for rule in CREDENTIAL_PATTERNS]), col("kind")
        )
        finding = struct("kind", "start", "end", "partner", "match_start").alias(
            "finding"
        )
        sorted_findings = sort_array(
            collect_list(struct("start", precedence, finding))
        ).finding
        findings = paired.where(is_strong | isnotnull("partner")).groupBy("row")
        findings = findings.agg(sorted_findings.alias("findings"))

        report = matches.where(coalesce("number", lit(0)) == 0).join(
            findings, "row", "left"
        )
        findings_or_empty = coalesce("findings", array()).alias("findings")
        return checkpoint(report.select("doc_id", "text_hash", findings_or_empty))


def redact_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = 200
) -> DataFrame:
    """Replace each merged span of secret values with ``mask``, preserving all rows and columns.

    Account names and endpoints are not redacted. Null texts and texts without findings are unchanged.
    """
    join_keys = row_identity_keys()
    findings = find_credentials(docs, reach).select(*join_keys, inline("findings"))
    secrets = findings.where(
        col("kind").isin([rule.name for rule in CREDENTIAL_PATTERNS if rule.is_secret])
    )
    secret_spans = secrets.select(*join_keys, "start", "end").distinct()
    secret_spans = broadcast_if_small(
        merge_spans(secret_spans, *join_keys).groupBy(*join_keys).agg(collect_spans())
    )

    def apply_mask(chars: Column) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            base_indices = array_repeat(start, (end - start).cast("int"))
            return array_join(
                transform(base_indices, lambda base, i: chars[base + i]), ""
            )

        starts = array_prepend("other.spans.end", lit(0))
        ends = array_append("other.spans.start", size(chars))
        return array_join(zip_with(starts, ends, extract_substring), mask)

    redacted = when(
        isnotnull("other.spans"), bind_once(split("own.text", ""), apply_mask)
    )
    joined = null_safe_join(docs, secret_spans, join_keys, "left")
    doc_struct = struct("own.*").withField("text", coalesce(redacted, "own.text"))
    return joined.select(doc_struct.alias("doc")).select("doc.*")


def _extract_all_matches() -> Column:
    """Extract the matches of every pattern, plus the scope boundaries if anything matched."""
    text = null_to_empty("text")
    patterns = dict.fromkeys(rule.pattern for rule in CREDENTIAL_PATTERNS)
    match_arrays = (
        _extract_matches(
            text,
            pattern_id,
            [rule for rule in CREDENTIAL_PATTERNS if rule.pattern == pattern],
        )
        for pattern_id, pattern in enumerate(patterns)
    )
    boundaries = _extract_matches(text, len(patterns), [_SCOPE_BOUNDARY])
    return bind_once(
        concat(*match_arrays),
        lambda matches: when(size(matches) > 0, concat(matches, boundaries)),
    )


def _extract_matches(
    text: Column, pattern_id: int, rules: list[CredentialPattern]
) -> Column:
    """Extract the matches of one pattern, labelling each with the first rule it satisfies.

    ``step`` is the distance from the end of the previous match to the end of this one.
    """
    pattern = rules[0].pattern

    def build_match_struct(
        match: Column, value: Column, preceding_text: Column
    ) -> Column:
        kind_exprs = (when(value.rlike(rule.form), rule.name) for rule in rules)
        return struct(
            lit(pattern_id).alias("pattern"),
            coalesce(*kind_exprs).alias("kind"),
            (length(preceding_text) + length(match)).alias("step"),
            length(value).alias("length"),
            length(match).alias("match_length"),
        )

    def build_match_array(matches: Column) -> Column:
        values = regexp_extract_all(text, lit(pattern), 1)
        gaps = F.slice(split(text, pattern), 1, size(matches))
        pairs = zip_with(matches, values, lambda match, value: array(match, value))
        structs = zip_with(
            pairs, gaps, lambda pair, gap: build_match_struct(pair[0], pair[1], gap)
        )
        return when(size(matches) > 0, structs).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_match_array)


def _locate_candidates(matches: DataFrame) -> DataFrame:
    """Return the candidate matches with their absolute offsets and scope ids."""
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = (
        F.sum("step")
        .over(running_window.partitionBy("row", "pattern").orderBy("number"))
        .cast("int")
    )
    match_spans = (
        matches.where(isnotnull("number")).repartition("row").withColumn("end", end)
    )
    start_exprs = ("end - length AS start", "end - match_length AS match_start")
    match_spans = match_spans.selectExpr("row", "number", "kind", *start_exprs, "end")
    is_boundary = col("kind") == _SCOPE_BOUNDARY.name
    scope = count_if(is_boundary).over(
        running_window.partitionBy("row").orderBy("start")
    )
    return match_spans.withColumn("scope", scope).where(~is_boundary)


def _find_nearby_pairs(candidates: DataFrame, reach: int) -> DataFrame:
    """Find each candidate's nearest complementary candidate and return ``row, number, partner``.

    The interval join uses bins of ``reach`` code points, so each bin contains only a few spans.
    """

    def explode_bins(margin: int) -> DataFrame:
        lower = col("start") - margin
        upper = col("end") + margin
        bins = sequence(floor(lower / reach), floor(upper / reach))
        return candidates.withColumn("cell", explode(bins))

    kind_pairs = [
        (secret, partner)
        for secret, partners in COMPLEMENTARY_KINDS.items()
        for partner in partners
    ]
    pair_keys = [
        " ".join(ordered_pair)
        for pair in kind_pairs
        for ordered_pair in (pair, pair[::-1])
    ]
    distance = expr("greatest(a.start - b.end, b.start - a.end, 0)")
    joined = (
        explode_bins(reach)
        .alias("a")
        .join(explode_bins(0).alias("b"), ["row", "scope", "cell"])
    )
    joined = joined.where(
        concat_ws(" ", "a.kind", "b.kind").isin(pair_keys) & (distance <= reach)
    )
    nearest = F.min(struct(distance, "b.start"))
    return joined.groupBy("row", "a.number").agg(nearest.start.alias("partner"))
