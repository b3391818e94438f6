"""Finding and redacting credentials, including those whose parts give nothing away on their own.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are always reported.
A weak one, such as a user name, a URL or a random-looking string, is reported only if a part that completes it
stands nearby in the same paragraph. All of it runs in the JVM, and only positions are stored or shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.frames import (
    with_columns_once,
    document_key,
    apply_text_edits,
    text_or_empty,
    bind_once,
)
from aislewise.sources.scratch import materialize, scratch_tables

# How many characters may lie between two parts of one credential.
MAX_MATCH_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class SecretPattern:
    """One kind of part. Its spans are the leftmost, non-overlapping matches of `regex`, or one `group` of each.

    That group must end the match. A span below `min_length` is dropped, though its match still takes up its place.
    A text is searched only if it holds one of the `cues`, so every match must hold one.
    With `report_whole`, a scan reports the whole match. It is still the group that is measured, linked and redacted.
    """

    kind: str
    role: str
    regex: str
    strong: bool = False
    cues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0
    report_whole: bool = False


def _build_assignment_pattern(
    kind: str, role: str, names: str, value: str, min_length: int, **options: bool
) -> SecretPattern:
    """The value that is given to one of some names, in either case, as in `name = "value"` or `name: value`."""
    regex = rf"""(?i)({names})["']?\x20*[:=]\x20*["']?({value})"""
    return SecretPattern(
        kind, role, regex, cues=(":", "="), group=2, min_length=min_length, **options
    )


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_SCHEME = r"\b[A-Za-z][A-Za-z0-9+]{1,15}://"
_BASE64 = "[A-Za-z0-9+/]"
# A run of base-64 characters with a digit and both cases, unless it is a part of an address.
_OPAQUE_TOKEN = (
    rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?=[A-Za-z+/]*+\d)(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"
    rf"(?<![.%#-])(?<![?&]\w{{1,20}}=){_BASE64}{{32,128}}+(?!{_BASE64})={{0,2}}"
)
# A PEM or PGP private key through its closing line or, if it was cut off, through its last line of base 64.
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?=[\s\S]{{0,160}}?{_BASE64}{{32}})"
    rf"(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}|(?:(?:\s|\\[rn])++{_BASE64}{{16,}}+=*+)++)"
)
_AUTHORIZATION = r"""(?i)authorization["']?\x20*+[:=]\x20*+["']?(?:bearer|basic|token)\x20++([\w+/.~=-]++)"""
# A signed JSON Web Token: two JSON objects and a signature, each in base 64.
_JWT = r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}+"
# The published prefixes of GitHub, GitLab, Slack, Stripe and Google tokens.
_VENDOR_TOKEN = r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}+"

# Spans that start at the same place are reported in this order.
PATTERNS = (
    _build_assignment_pattern(
        "assign",
        SECRET,
        _SECRET_NAMES,
        "[A-Za-z0-9+/_.=-]+",
        6,
        strong=True,
        report_whole=True,
    ),
    SecretPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True, cues=("AKIA",)
    ),
    SecretPattern("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    SecretPattern(
        "url_login",
        SECRET,
        rf"{_SCHEME}([^\s/:@]++:[^\s/@]++)(?=@)",
        strong=True,
        cues=("://",),
        group=1,
    ),
    SecretPattern(
        "private_key", SECRET, _PRIVATE_KEY, strong=True, cues=("-----BEGIN ",)
    ),
    SecretPattern(
        "authorization",
        SECRET,
        _AUTHORIZATION,
        strong=True,
        cues=(":", "="),
        group=1,
        min_length=16,
    ),
    SecretPattern("web_token", SECRET, _JWT, strong=True, cues=(".eyJ",)),
    SecretPattern(
        "issued_token",
        SECRET,
        _VENDOR_TOKEN,
        strong=True,
        cues=("_", "glpat-", "xox", "AIza"),
    ),
    _build_assignment_pattern(
        "account",
        IDENTIFIER,
        "(?<![a-z])(?:user(?:_?name)?|login|account|(?:client|key)_?id)",
        r"[\w.@-]+",
        3,
    ),
    _build_assignment_pattern(
        "passphrase",
        SECRET,
        "(?<![a-z])(?:pass(?:phrase)?|pwd|pin|auth)",
        r"""[^\s"',;\[]+""",
        4,
    ),
    SecretPattern("opaque", SECRET, _OPAQUE_TOKEN),
    SecretPattern("url", ENDPOINT, rf"""{_SCHEME}[^\s"'<>]++""", cues=("://",)),
    _build_assignment_pattern(
        "host",
        ENDPOINT,
        "(?<![a-z])(?:host(?:name)?|server|endpoint)",
        r"\w[\w.:-]*",
        3,
    ),
    SecretPattern(
        "socket", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b", cues=(":",)
    ),
)
KINDS = [pattern.kind for pattern in PATTERNS]

_BLANK_LINE = SecretPattern("blank_line", BOUNDARY, r"\n[\x20\t\r]*+\n")


def _match_pattern(pattern: SecretPattern) -> Column:
    """The sizes of a pattern's spans in `text`, and the `step` to each one's end from that of the one before.

    SQL gives the texts of all matches and of the gaps between them, but not their positions. Those are sums of steps.
    `lead` counts the characters before a span that are reported with it.
    """
    text, regex = F.col("text"), F.lit(pattern.regex)

    def describe(found: Column, number: Column) -> Column:
        step = F.concat(found["gap"], found["match"])
        lead = (
            F.length(found["match"]) - F.length(found["span"])
            if pattern.report_whole
            else F.lit(0)
        )
        return F.struct(
            F.lit(pattern.kind).alias("kind"),
            F.lit(pattern.role).alias("role"),
            F.lit(pattern.strong).alias("strong"),
            number.alias("number"),
            (F.length(found["span"]) >= pattern.min_length).alias("valid"),
            F.length(step).alias("step"),
            F.length(found["span"]).alias("length"),
            lead.alias("lead"),
            F.octet_length(step).alias("byte_step"),
            F.octet_length(found["span"]).alias("byte_length"),
        )

    def describe_all(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        spans = (
            F.regexp_extract_all(text, regex, pattern.group)
            if pattern.group
            else matches
        )
        found = F.arrays_zip(gaps, matches, spans).cast(
            "array<struct<gap:string,match:string,span:string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(found, describe))

    described = bind_once(F.regexp_extract_all(text, regex, 0), describe_all)
    return (
        F.when(reduce(or_, map(text.contains, pattern.cues)), described)
        if pattern.cues
        else described
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Per row, `doc` and the `matches` of all patterns. Paragraphs matter only where there is a weak match."""

    def together(*arrays: Column) -> Column:
        return F.flatten(F.array_compact(F.array(*arrays)))

    found = with_columns_once(
        docs.select(document_key(), text_or_empty()),
        parts=together(*map(_match_pattern, PATTERNS)),
    )
    boundaries = F.when(
        F.exists("parts", lambda part: ~part["strong"]), _match_pattern(_BLANK_LINE)
    )
    return found.select("doc", together(F.col("parts"), boundaries).alias("matches"))


def _resolve_spans(searched: DataFrame) -> DataFrame:
    """A row for each part of each distinct document, with its span and the number of its paragraph, `scope`."""
    parts = (
        searched.where(F.size("matches") > 0)
        .dropDuplicates(["doc"])
        .select("doc", F.inline("matches"))
    )
    same_kind = Window.partitionBy("doc", "kind").orderBy("number")
    for unit in ("", "byte_"):
        end = F.sum(f"{unit}step").over(same_kind)
        parts = parts.withColumns(
            {f"{unit}start": end - F.col(f"{unit}length"), f"{unit}end": end}
        )
    is_boundary = F.col("role") == BOUNDARY
    return (
        parts.withColumn(
            "scope",
            F.count_if(is_boundary).over(Window.partitionBy("doc").orderBy("start")),
        )
        .where(F.col("valid") & ~is_boundary)
        .select(
            "doc",
            "scope",
            "kind",
            "role",
            "strong",
            "lead",
            "start",
            "end",
            "byte_start",
            "byte_end",
        )
    )


def _filter_confirmed_matches(parts: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones that are completed: a secret by another role, the others by a secret.

    The interval join is an equi-join on stretches of the text, so a part meets only the few others around it.
    """

    def stretches(margin: int) -> Column:
        first, last = (
            F.floor(place / (reach + 1))
            for place in (F.col("start") - margin, F.col("end") + margin)
        )
        return F.explode(F.sequence(first, last))

    weak = parts.where("NOT strong").withColumn("stretch", stretches(0)).alias("weak")
    partners = parts.withColumn("stretch", stretches(reach)).alias("partner")
    gap = F.greatest("weak.start", "partner.start") - F.least("weak.end", "partner.end")
    completes = [
        *(
            F.col(f"weak.{key}") == F.col(f"partner.{key}")
            for key in ("doc", "scope", "stretch")
        ),
        (F.col("weak.role") == SECRET) != (F.col("partner.role") == SECRET),
        gap.between(0, reach),
    ]
    return parts.where("strong").unionByName(
        weak.join(partners, completes, "left_semi").drop("stretch").distinct()
    )


def scan_secrets(docs: DataFrame, reach: int = MAX_MATCH_DISTANCE) -> DataFrame:
    """Per row: `doc_id` and the `spans` (kind, start, end) found in its whole text.

    Positions count code points from 0 and the end is exclusive. Spans are ordered by start and then as in
    `PATTERNS`; those of different kinds may overlap. A null or empty text has none. Repeated rows and null ids each
    get their result, other columns are ignored, and no rows give no rows. An `assign` span starts at the name.
    """
    with scratch_tables(docs.sparkSession) as keep:
        searched = keep(_find_matches(docs))
        span = F.struct("kind", "start", "end").alias("span")
        in_order = F.sort_array(
            F.collect_list(
                F.struct("start", F.array_position(F.lit(KINDS), F.col("kind")), span)
            )
        )
        reported = _filter_confirmed_matches(
            keep(_resolve_spans(searched)), reach
        ).withColumn("start", F.col("start") - F.col("lead"))
        spans = reported.groupBy("doc").agg(in_order["span"].alias("spans"))
        every_row = searched.select("doc").join(spans, "doc", "left")
        return materialize(
            every_row.select(
                "doc.doc_id", F.coalesce("spans", F.array()).alias("spans")
            )
        )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_MATCH_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """All rows and columns of `docs`, with a placeholder for each span of `scan_secrets`.

    Spans that overlap or touch share one placeholder. Texts without a span, null ones too, stay as they are.
    Of an assignment only the value is replaced, so that the text still says what stood there.
    """
    earlier = (
        Window.partitionBy("doc")
        .orderBy("byte_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = F.col("covered")
    harmless = F.when(
        covered.isNull() | (covered < F.col("byte_start")),
        F.struct(
            F.coalesce(covered, F.lit(0)).alias("start"),
            F.col("byte_start").alias("end"),
        ),
    )
    with scratch_tables(docs.sparkSession) as keep:
        remains = materialize(
            _filter_confirmed_matches(
                keep(_resolve_spans(keep(_find_matches(docs)))), reach
            )
            .withColumn("covered", F.max("byte_end").over(earlier))
            .groupBy("doc")
            .agg(
                F.struct(
                    F.sort_array(F.collect_list(harmless)).alias("pieces"),
                    F.max("byte_end").alias("tail"),
                )
            )
        )

    def redacted(text: Column, remain: Column) -> Column:
        # Cutting bytes takes as long as the piece is; cutting characters would count from the start every time.
        def cut(data: Column) -> Column:
            pieces = F.transform(
                remain["pieces"],
                lambda at: F.substr(data, at["start"] + 1, at["end"] - at["start"]),
            )
            return F.array_append(pieces, F.substr(data, remain["tail"] + 1)).cast(
                "array<string>"
            )

        return F.array_join(bind_once(text.cast("binary"), cut), placeholder)

    return apply_text_edits(docs, remains, redacted)
