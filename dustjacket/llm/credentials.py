"""Secret scanning that links the parts of a credential, using built-in DataFrame functions.

Base rule matches are always reported. Weak matches, such as a user name, a short password or a
server address, are reported only near a complementary match: an identifier or endpoint needs a
secret, and a secret needs an identifier or endpoint. The two must be within ``max_distance``
characters and in the same scope. A scope ends at a blank line, at a line of dashes or before a
``[section]`` heading.

The text is scanned once. The scan outputs match and gap lengths rather than the matched text, so no
secret is ever shuffled or written to scratch space.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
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

from dustjacket.functions.columns import let
from dustjacket.sources.scratch import materialize

MAX_LINK_DISTANCE = 200
SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE = "scope"


class CredentialRule(NamedTuple):
    """A regex detection rule. ``min_value`` is the minimum length of the second capture group."""

    name: str
    role: str
    pattern: str
    min_value: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;&]"""

# Matches of these rules are always reported, even without a complementary match.
BASE_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_value=8,
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", SECRET, r"[0-9a-f]{32,}"),
)
_WEAK_ADDRESS_RULES = (
    CredentialRule(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|uid|(?:client|app|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}++"
        r"|(?<=://)[^\s:/@]++(?=:[^\s/@]++@)",
    ),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}|[a-z]{{2,12}}+://){_VALUE_CHAR_PATTERN}++"
        r"|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}",
    ),
)
_WEAK_SECRET_RULES = (
    CredentialRule(
        "password",
        SECRET,
        rf"(?i)(?:password|passwd|secret){_ASSIGNMENT_PATTERN}(?![A-Za-z0-9+/_.=-]{{8}}){_VALUE_CHAR_PATTERN}++"
        rf"|(?<![a-z])(?:pwd|pass|passphrase|pin){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}++"
        r"|(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]++(?=@)",
    ),
    CredentialRule(
        "key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{32,}+={0,2}",
    ),
)
_SCOPE_END_RULE = CredentialRule(
    "scope", SCOPE, r"\n(?=[\x20\t\r-]*+\n|\[[^\[\]\n]++\])"
)
_RULES = (*BASE_RULES, *_WEAK_ADDRESS_RULES, *_WEAK_SECRET_RULES, _SCOPE_END_RULE)


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and the credential ``spans`` for every row; other columns are dropped.

    Each span has a ``kind`` (the rule name), a zero-based ``start`` and an exclusive ``end`` in code
    points, and a ``linked`` flag that is true if it is reported only because of a complementary
    match. Matches of one rule are leftmost and non-overlapping. Spans are sorted by start, then by
    rule definition order.

    Null and empty texts have no spans, and long texts are not truncated. Each row is scanned
    independently, even if its id is null or duplicated.
    """
    scanned_df = materialize(_scan_documents(docs), "matches")
    matches_df = _locate_matches(scanned_df)
    is_base = col("kind") < len(BASE_RULES)
    findings_df = (
        matches_df.filter(is_base)
        .unionByName(
            _join_nearby_complements(
                matches_df.filter(~is_base), matches_df, max_distance
            )
        )
        .groupBy("row")
        .agg(collect_set(struct("start", "kind", "end")).alias("found"))
    )

    def format_span(span: Column) -> Column:
        return struct(
            lit([rule.name for rule in _RULES])[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            (span.kind >= len(BASE_RULES)).alias("linked"),
        )

    spans = coalesce(transform(sort_array("found"), format_span), array())
    # Force a sort-merge join: the planner sizes an array as one element and might broadcast these.
    return scanned_df.join(findings_df.hint("merge"), "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Extract each row's matches.

    Weak secret and scope rules are skipped for rows with no identifier or endpoint to link to.
    """

    def add_linkable_matches(initial_matches: Column) -> Column:
        has_address = exists(
            initial_matches, lambda match: _get_role(match.kind) != SECRET
        )
        all_matches = concat(
            initial_matches,
            *map(_extract_matches, (*_WEAK_SECRET_RULES, _SCOPE_END_RULE)),
        )
        return when(has_address, all_matches).otherwise(initial_matches)

    matches = let(
        concat(*map(_extract_matches, (*BASE_RULES, *_WEAK_ADDRESS_RULES))),
        add_linkable_matches,
    )
    row_id = monotonically_increasing_id()
    return docs.select(row_id.alias("row"), "doc_id", matches.alias("matches"))


def _extract_matches(kind: CredentialRule) -> Column:
    """Return one rule's matches in order, each with its length and the preceding gap's length."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, kind.pattern, 2) if kind.min_value else match
        return struct(
            lit(_RULES.index(kind)).alias("kind"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(value) >= kind.min_value).alias("passes"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split("text", kind.pattern), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(matches, gaps, build_match_struct)
        ).otherwise(array())

    return let(regexp_extract_all("text", lit(kind.pattern), 0), zip_with_gaps)


def _locate_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets and scope index."""
    matches_df = scanned_df.select("row", posexplode("matches")).select(
        "row", "pos", "col.*"
    )
    rule_window = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(col("gap") + col("length")).over(rule_window)
    is_scope_end = _get_role(col("kind")) == SCOPE
    scope = count_if(is_scope_end).over(Window.partitionBy("row").orderBy("start"))
    return (
        matches_df.repartition("row")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", scope)
        .filter(col("passes") & ~is_scope_end)
        .select("row", "scope", "kind", "start", "end")
    )


def _join_nearby_complements(
    weak_df: DataFrame, matches_df: DataFrame, max_distance: int
) -> DataFrame:
    """Keep weak matches that have a nearby complement, using a range join binned by text offset."""

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / (max_distance + 1))
        last_bin = floor((col("end") + margin) / (max_distance + 1))
        return df.withColumn("cell", explode(sequence(first_bin, last_bin)))

    is_secret = _get_role(col("kind")) == SECRET
    left_df = explode_bins(weak_df, 0).withColumn("secret", ~is_secret).alias("weak")
    right_df = (
        explode_bins(matches_df, max_distance)
        .withColumn("secret", is_secret)
        .alias("other")
    )
    join_keys = ("row", "scope", "cell", "secret")
    join_conditions = [
        *(col(f"weak.{key}") == col(f"other.{key}") for key in join_keys),
        col("weak.start") <= col("other.end") + max_distance,
        col("other.start") <= col("weak.end") + max_distance,
    ]
    return left_df.join(right_df.hint("merge"), join_conditions, "left_semi").drop(
        "cell", "secret"
    )


def _get_role(kind: Column) -> Column:
    return lit([rule.role for rule in _RULES])[kind]
