"""Secret scanning based on ownership frequency, using only native DataFrame functions.

Candidates are found with regexes and their values are hashed immediately, so no plaintext secret
is shuffled or stored. Distinct repositories and owners are counted per hash across the corpus. A
value shared by many owners is treated as an example copied from documentation; a high-entropy value
with a single owner is probably live.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.columns import let, named
from tillhouse.llm.spans import contains_any, find_matches
from tillhouse.llm.texts import text_or_empty
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex, its prefilter substrings, and the capture group that holds the secret.

    Every match must contain at least one of the substrings in ``hints``.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    group: int = 0


# Matches of these detectors are always reported, regardless of corpus frequency.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        (":", "="),
        group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Published token formats and high-entropy strings, reported only if they could be live.
EXTENDED_DETECTORS = (
    Detector(
        "provider",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|npm_|AIza|ASIA)[\w-]{16,}",
        ("_", "glpat-", "xox", "AIza", "ASIA"),
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", ("eyJ",)),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{1,31}-----",
        ("PRIVATE KEY",),
        group=1,
    ),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)@", ("://",), group=1),
    Detector("bearer", r"Bearer ([\w.~+/=-]{20,})", ("Bearer ",), group=1),
    Detector(
        "random",
        r"(?<![A-Za-z0-9+/])(?![0-9a-f]{24})[A-Za-z0-9+/]{32,}={0,2}",
        tuple("0123456789"),
    ),
)
_MIN_SECRET_LENGTH = 6
_MIN_ENTROPY_BITS_PER_CHAR = 3.0
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{5}|123456|[<{]"
)


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 2,
    max_repositories: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, ordered by start offset and then by detector.

    A finding has ``kind``, ``start``, ``end`` (of the whole match, in code points), ``base``,
    ``secret_sha256``, ``n_repositories``, ``n_owners`` and a ``verdict``:

    - ``example``: shared by more than ``max_owners`` owners, or by multiple owners across more than
      ``max_repositories`` repositories;
    - ``live``: specific to its owners, random-looking and not a placeholder;
    - ``weak``: neither of the above.

    Base-detector findings are always included; others only if they look random and are not
    placeholders. Null text is treated as empty. Null owners count as one owner, and an owner's null
    repositories as one repository. Duplicate rows are preserved and do not inflate these counts.
    """
    text = col("text")
    detectors = enumerate((*BASE_DETECTORS, *EXTENDED_DETECTORS))
    candidate_array = concat(
        *(_find_candidates(text, rank, detector) for rank, detector in detectors)
    )
    ownership_cols = [
        named(repository_col).alias("repository"),
        named(owner_col).alias("owner"),
    ]
    scanned = materialize(
        docs.select("doc_id", *ownership_cols, text_or_empty().alias("text"))
        .withColumns(
            {"row": monotonically_increasing_id(), "candidates": candidate_array}
        )
        .drop("text")
    )
    candidates = scanned.select("row", "repository", "owner", inline("candidates"))
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners > max_owners) | (
        (n_owners > 1) & (n_repositories > max_repositories)
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("weak")
    )
    classified = salted_join(
        candidates, count_secret_ownership(candidates), ["secret_sha256"], "row"
    ).withColumns({"verdict": verdict, "base": col("rank") < len(BASE_DETECTORS)})
    fields = [
        "kind",
        "end",
        "base",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    ]
    sorted_findings = sort_array(collect_list(struct("start", "rank", *fields)))
    findings_by_row = (
        classified.filter("base OR looks_live")
        .groupBy("row")
        .agg(sorted_findings.alias("found"))
    )
    findings = transform(
        coalesce("found", array()), lambda finding: finding.dropFields("rank")
    )
    return scanned.join(findings_by_row, "row", "left").select(
        "doc_id", findings.alias("findings")
    )


def count_secret_ownership(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each ``secret_sha256``.

    Every step uses partial aggregation, so a very common value does not cause task skew.
    """
    occurrences = candidates.select("secret_sha256", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("secret_sha256", "owner").count()
    return per_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def _find_candidates(text: Column, rank: int, detector: Detector) -> Column:
    def build_candidate(match: Column, secret: Column) -> Column:
        candidate = struct(
            lit(detector.kind).alias("kind"),
            lit(rank).alias("rank"),
            match.start.alias("start"),
            match.end.alias("end"),
            sha2(secret, 256).alias("secret_sha256"),
            _is_likely_real_secret(secret).alias("looks_live"),
        )
        return when(length(secret) >= _MIN_SECRET_LENGTH, candidate)

    def extract_candidate(match: Column) -> Column:
        secret = regexp_extract(match.value, detector.pattern, detector.group)
        return let(secret, lambda value: build_candidate(match, value))

    matches = find_matches(text, detector.pattern, contains_any(text, detector.hints))
    return F.filter(
        transform(matches, extract_candidate), lambda candidate: candidate.isNotNull()
    )


def _is_likely_real_secret(secret: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(secret, char)) / length(secret)
        return acc - frequency * log2(frequency)

    entropy = aggregate(array_distinct(split(secret, "")), lit(0.0), add_entropy_term)
    has_digit_and_letter = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    return (
        has_digit_and_letter
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= _MIN_ENTROPY_BITS_PER_CHAR)
    )
