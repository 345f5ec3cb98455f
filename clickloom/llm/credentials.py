"""Detect secrets in text by linking credential parts, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are
specific enough to be reported on their own. The others are weak: a user name, a host or a
random-looking string is reported only if an interval join finds a complementary part nearby in the
same scope. The join carries only match offsets, never the text. A connection string such as
`scheme://user:password@host` contains all three parts, which are matched separately so that they link.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import spans
from clickloom.llm.corpus import DOC_KEY, join_doc_results, select_keyed_texts
from clickloom.runtime import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# A scope ends at the line break before a blank line, a `[section]` header or a `---` line.
SCOPE_BOUNDARY_PATTERN = r"\n(?=(?:\[[^\]\n]*+\]|---)?[ \t\r]*+\n)"
_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
# The URL prefix before the password. A lookbehind must have a bounded length, so the user name is capped.
_URL_USER_PATTERN = r"://[^\s:/@]{0,256}:"
# Password placeholders used in templates and documentation: `$NAME`, `{name}`, `<name>`, `%s` or asterisks.
_PLACEHOLDER_PATTERN = r"^(?:\$[A-Z_]++|\$?\{.*\}|<.*>|%s|\*++)$"


@dataclass(frozen=True)
class Part:
    """Detection rule for one kind of credential part. Every match contains one of `markers`, a cheap prefilter."""

    kind: str
    role: str
    pattern: str
    markers: tuple[str, ...] = ("",)
    confirm: Callable[[Column], Column] | None = None


BASE_PARTS = (
    Part(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        markers=(":", "="),
        confirm=lambda value: value.rlike(rf"^\w++{_ASSIGNMENT_PATTERN}+.{{6}}"),
    ),
    Part("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}+", markers=("AKIA",)),
    Part("hex", SECRET, "[0-9a-f]{24,}+"),
)

# Formats that are published by their issuers and used only for secrets.
STRONG_PARTS = (
    Part(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,32}PRIVATE KEY-----",
        markers=("PRIVATE KEY",),
    ),
    Part(
        "issued_token",
        SECRET,
        r"(?<![\w-])(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_)[\w-]{20,}+",
        markers=("_", "-"),
        confirm=lambda value: value.rlike("[0-9]"),
    ),
    Part(
        "web_token",
        SECRET,
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        markers=(".eyJ",),
    ),
)

WEAK_PARTS = (
    Part(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|client_?id|account_?(?:s?id|name)){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}+",
        markers=(":", "="),
    ),
    Part(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|(?:access|account|secret)_?key){_ASSIGNMENT_PATTERN}[^\s"',;]++""",
        markers=(":", "="),
    ),
    Part(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/]{32,}+={0,2}",
        confirm=lambda value: value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & value.rlike("[0-9]"),
    ),
    Part(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:(?:host(?:name)?|server|endpoint|url){_ASSIGNMENT_PATTERN}"
        r"""|(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|s3|ldaps?)://|https?://api\.)"""
        r"""[^\s"',;]++""",
        markers=(":", "="),
    ),
    Part(
        "authorization",
        SECRET,
        rf"(?i)(?<![a-z])authorization{_ASSIGNMENT_PATTERN}(?:bearer|basic) ++[\w.~+/-]{{8,}}+=*+",
        markers=(":", "="),
    ),
    Part(
        "url_login", IDENTIFIER, r"(?<=://)[^\s:/@]++(?=:[^\s/@]++@)", markers=("://",)
    ),
    Part(
        "url_password",
        SECRET,
        rf"(?<=:)(?<={_URL_USER_PATTERN})(?![0-9]*+[?#])[^\s/@\"]++(?=@)",
        markers=("://",),
        confirm=lambda value: ~value.rlike(_PLACEHOLDER_PATTERN),
    ),
    Part(
        "url_host",
        ENDPOINT,
        r"(?<=@)(?<=://[^\s/@]{1,1024}@)[\w.:-]++",
        markers=("://",),
    ),
)

PARTS = BASE_PARTS + STRONG_PARTS + WEAK_PARTS
BASE_KINDS = [part.kind for part in BASE_PARTS]
KINDS = [part.kind for part in PARTS]


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add `secrets`, the spans (`kind`, `start`, `end`, `linked`) sorted by start and kind, and `redacted_text`.

    A secret and an identifier or endpoint are `linked` if they are in the same scope (a paragraph or
    a section), do not overlap, and are at most `reach` characters apart. Base and strong kinds are
    always reported; weak kinds only when linked. Spans with identical offsets are deduplicated,
    keeping the kind listed first in `KINDS`. Null or empty text has no spans and is left unchanged.
    Parts from different rows never link, even if the rows have duplicate or null ids.
    """
    parts = materialize(_extract_parts(select_keyed_texts(docs)).distinct())
    spans_by_doc = (
        parts.filter(
            F.col("kind").isin([part.kind for part in BASE_PARTS + STRONG_PARTS])
        )
        .withColumn("linked", F.lit(False))
        .unionByName(
            _filter_paired_parts(parts, reach).withColumn("linked", F.lit(True))
        )
        .groupBy(*DOC_KEY, "start", "end")
        .agg(
            F.min_by("kind", F.array_position(F.lit(KINDS), F.col("kind"))).alias(
                "kind"
            ),
            F.bool_or("linked").alias("linked"),
        )
        .groupBy(*DOC_KEY)
        .agg(
            spans.sort_spans(
                F.collect_list(F.struct("kind", "start", "end", "linked")), KINDS
            ).alias("spans")
        )
    )
    annotated = join_doc_results(
        docs,
        spans_by_doc,
        lambda result: F.struct(
            F.coalesce(result["spans"], F.array()).alias("secrets")
        ),
    )
    return annotated.withColumn(
        "redacted_text", spans.redact(F.make_valid_utf8("text"), F.col("secrets"))
    )


def _extract_parts(texts: DataFrame) -> DataFrame:
    """Return one row per match, with its scope's start offset in `scope`. Matches never cross a scope boundary."""

    def add_start_offsets(scopes: Column) -> Column:
        ends = spans.running(F.transform(scopes, lambda scope: F.length(scope) + 1))
        return F.zip_with(
            scopes,
            ends,
            lambda text, end: F.struct(
                (end - F.length(text) - 1).alias("scope"), text.alias("text")
            ),
        )

    scopes = texts.select(
        *DOC_KEY,
        F.inline(spans.let(F.split("text", SCOPE_BOUNDARY_PATTERN), add_start_offsets)),
    )
    return scopes.select(
        *DOC_KEY, "scope", F.inline(F.concat(*map(_find_part_matches, PARTS)))
    )


def _find_part_matches(part: Part) -> Column:
    def build_span(match: Column) -> Column:
        start, end = (
            (F.col("scope") + match[field]).alias(field) for field in ("start", "end")
        )
        return F.struct(
            F.lit(part.kind).alias("kind"), F.lit(part.role).alias("role"), start, end
        )

    matches = spans.find_matches(F.col("text"), part.pattern)
    if part.confirm:
        matches = F.filter(matches, lambda match: part.confirm(match["value"]))
    return spans.spans_when(
        reduce(or_, map(F.col("text").contains, part.markers)),
        F.transform(matches, build_span),
    )


def _filter_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Keep parts with a complementary part nearby. The interval semi join is binned, with few parts per bin."""

    def explode_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(bound / (reach + 1))
            for bound in (F.col("start") - margin, F.col("end") + margin)
        )
        return parts.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))

    gap = F.greatest(
        F.col("other.start") - F.col("own.end"), F.col("own.start") - F.col("other.end")
    )
    conditions = [
        *(
            F.col(f"own.{name}") == F.col(f"other.{name}")
            for name in (*DOC_KEY, "scope", "stretch")
        ),
        (F.col("own.role") == SECRET) != (F.col("other.role") == SECRET),
        gap.between(0, reach),
    ]
    return (
        explode_bins(0)
        .alias("own")
        .join(explode_bins(reach).alias("other"), conditions, "left_semi")
        .drop("stretch")
    )
