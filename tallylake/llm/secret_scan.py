"""Detect credentials and use ownership counts to distinguish live secrets from examples.

A tutorial key appears in the repositories of many unrelated owners, whereas a leaked key is limited
to one owner, however many copies that owner has. Each candidate is therefore hashed, and distinct
owners and repositories are counted per hash across the corpus. Candidate secrets are shuffled and
stored only as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import bind_once, row_key, text_or_empty
from tallylake.llm.spans import Detector, attach_spans, find_spans, redact
from tallylake.operators.joins import join_groups
from tallylake.sources.workspace import materialize

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_BEARER_PATTERN = r"(?i:bearer)\x20+"
_URL_USER_PATTERN = r"://[\w.%+-]++:"

# Documented access token prefixes for common services.
_TOKEN_PREFIXES = (
    r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_"
)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678"
)

_MIN_ENTROPY_BITS_PER_CHAR = 2.8


def _extract_secret(match: Column) -> Column:
    """Strip the assignment, bearer or URL prefix so a secret hashes the same in every context."""
    return F.regexp_replace(
        match, f"^(?:{_ASSIGNMENT_PATTERN}|{_BEARER_PATTERN}|{_URL_USER_PATTERN})", ""
    )


def _mixes_cases_and_digits(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN + r"[A-Za-z0-9+/_.=-]+",
        lambda match: F.length(_extract_secret(match)) >= 6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}+"),
    Detector("hex", r"[0-9a-f]{24,}+"),
)

# Matches from these detectors are reported only when classified as live across the corpus.
OWNED_DETECTORS = (
    Detector("service_token", rf"\b(?:{_TOKEN_PREFIXES})[\w-]{{16,}}+"),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Detector(
        "bearer",
        _BEARER_PATTERN + r"[\w.~+/=-]{16,}+",
        lambda match: match.rlike("[0-9]"),
    ),
    Detector("url_password", _URL_USER_PATTERN + r"[^\s/:@]{6,}+(?=@)"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}+(?:-----END [A-Z ]++-----)?",
    ),
    Detector(
        "random",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}",
        _mixes_cases_and_digits,
    ),
)


def _looks_live(secret: Column) -> Column:
    """Check that a secret is not a placeholder and meets the Shannon entropy threshold."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(secret, character)) / F.length(secret)
        return acc - bind_once(probability, lambda p: p * F.log2(p))

    entropy = F.aggregate(
        F.array_distinct(F.split(secret, "")), F.lit(0.0), add_entropy_term
    )
    return ~secret.rlike(_PLACEHOLDER_PATTERN) & (entropy >= _MIN_ENTROPY_BITS_PER_CHAR)


def find_secret_candidates(
    docs: DataFrame,
    join_key: Column,
    text_column: str,
    owner_column: str,
    repository_column: str,
) -> DataFrame:
    """Return one row per match with its span, owner, repository, `secret_hash` and `looks_live`."""
    matches = find_spans(
        text_or_empty(text_column), (*BASE_DETECTORS, *OWNED_DETECTORS)
    )
    secret = _extract_secret(F.col("match.value"))
    return (
        docs.select(
            join_key.alias("key"),
            F.col(owner_column).alias("owner"),
            F.col(repository_column).alias("repository"),
            matches.alias("matches"),
        )
        # With a plain explode, Spark would add a non-empty filter that scans each text again.
        .withColumn("match", F.explode_outer("matches"))
        .where(F.col("match").isNotNull())
        .select(
            "key",
            "owner",
            "repository",
            "match.kind",
            "match.start",
            "match.end",
            F.sha2(secret, 256).alias("secret_hash"),
            bind_once(secret, _looks_live).alias("looks_live"),
        )
    )


def classify_by_ownership(
    candidates: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    """Return `n_owners`, `n_repositories` and `verdict` for each `secret_hash`."""
    is_example = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = F.when(is_example, "example").when(F.col("looks_live"), "live")
    return (
        candidates.select("secret_hash", "looks_live", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "looks_live", "owner")
        .count()
        .groupBy("secret_hash", "looks_live")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .drop("looks_live")
    )


def scan_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `spans` column of detected secrets, sorted by start offset and then detector order.

    Each span includes its secret's `n_owners`, `n_repositories` and `verdict`. The verdict is
    `example` if the secret appears across at least `example_owners` owners and
    `example_repositories` repositories. Otherwise it is `live` or `placeholder`, based on the
    placeholder and entropy checks. Matches from `BASE_DETECTORS` are always reported, and other
    matches only if live. By default, each document is treated as a repository owned by its source.

    The full text is scanned, and null text yields no spans. Null owners count as one owner, and an
    owner's null repositories count as one repository. Duplicate rows each receive their spans but
    do not inflate the counts. Other columns pass through, except that an existing `spans` column
    is overwritten. Empty input produces an empty result.
    """
    join_key = row_key(id_column, text_column)
    candidates = materialize(
        find_secret_candidates(
            docs, join_key, text_column, owner_column, repository_column
        )
    )
    classified = classify_by_ownership(candidates, example_owners, example_repositories)
    kinds = [detector.kind for detector in (*BASE_DETECTORS, *OWNED_DETECTORS)]
    span = F.struct("kind", "start", "end", "verdict", "n_owners", "n_repositories")
    sortable_span = F.struct(
        "start", F.array_position(F.lit(kinds), F.col("kind")), span.alias("span")
    )
    is_base = F.col("kind").isin([detector.kind for detector in BASE_DETECTORS])
    spans_by_key = (
        join_groups(candidates, classified, ["secret_hash"])
        .where(is_base | (F.col("verdict") == "live"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(sortable_span))["span"].alias("spans"))
    )
    return attach_spans(docs, join_key, materialize(spans_by_key))


def redact_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace spans reported by `scan_secrets` with markers, preserving all rows and columns."""
    wrapped = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.col(owner_column).alias("owner"),
        F.col(repository_column).alias("repository"),
    )
    # Clear the nested copy of the text so the join does not shuffle it twice.
    scan_input = wrapped.withColumn(
        "row", F.col("row").withField(text_column, F.lit(""))
    )
    redacted_row = F.col("row").withField(text_column, redact("text", "spans"))
    return (
        scan_secrets(scan_input, "owner", "repository")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )
