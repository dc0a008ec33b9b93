"""Detect secrets and link the related parts of a credential. No Python runs on executors.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are specific
enough to be reported on their own. Weak patterns, such as a user name, a short password or a URL, are
common in harmless text and are reported only when a complementary part appears nearby in the same scope.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import select_texts_by_id
from tripmill.scratch import stage

MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class SecretPattern:
    """Detection rule that accepts leftmost, non-overlapping matches of ``pattern`` that also match ``requires``.

    If ``marks`` is set, every match contains one of its characters, so texts without any can be skipped.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    requires: str = ""
    marks: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"

# Findings with the same start offset are listed in this order.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        requires=rf"^\w+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{8}}",
        marks=":=",
    ),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "secret", r"[0-9a-f]{32,}"),
    SecretPattern(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key|app)_?s?id){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        weak=True,
        marks=":=",
    ),
    SecretPattern(
        "passphrase",
        "secret",
        rf"(?i)(?:password|passwd|secret){_ASSIGNMENT_PATTERN}(?!{_VALUE_CHAR_PATTERN}{{8}})[^\s\"',;]{{4,}}"
        rf"|(?<![a-z])(?:pwd|pass|passphrase){_ASSIGNMENT_PATTERN}[^\s\"',;]{{4,}}",
        weak=True,
        marks=":=",
    ),
    SecretPattern(
        "url_password",
        "secret",
        r":(?<=://[\w.%-]{1,64}:)[^\s/@]{3,}@",
        weak=True,
        marks="@",
    ),
    SecretPattern(
        "key",
        "secret",
        r"[A-Za-z0-9+/]{30,}={0,2}",
        weak=True,
        requires=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d).{30,90}$",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        r"://(?<=[A-Za-z0-9]://)[^\s\"'<>,;]+"
        rf"|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]{{3,}}+(?!://)(?::\d+)?",
        weak=True,
    ),
)
KINDS = tuple(shape.kind for shape in SECRET_PATTERNS)

# A blank line, a separator such as --- or a section header such as [prod] starts a new scope.
_SCOPE_BREAK = SecretPattern(
    "scope", "scope", r"\n[\x20\t\r]*+(?:\n|---|\[[\w .-]{1,80}\])"
)


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``role``, ``weak``, ``scope``, ``start`` and ``end``.

    Positions are zero-based code point offsets and ``end`` is exclusive; secret values are never copied.
    A weak secret requires an identifier or endpoint within ``reach`` characters in the same scope, and a weak
    identifier or endpoint likewise requires a secret. Findings of different kinds may overlap or share a start.

    Null and empty texts have no findings. Rows with a null ID are dropped, and duplicate IDs keep the
    greatest text. Other columns are ignored, and empty input produces empty output.
    """
    candidates = stage(_find_candidates(select_texts_by_id(docs)))
    return candidates.filter("NOT weak").unionByName(
        _filter_paired_weak_matches(candidates, reach)
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Find all candidates with their offsets and scopes. The scan emits match lengths, never the matched text."""
    # Weak identifiers, endpoints and scopes are only needed for the few texts that may contain a secret.
    context_patterns = [
        *(shape for shape in SECRET_PATTERNS if shape.weak and shape.role != "secret"),
        _SCOPE_BREAK,
    ]
    has_secret = (
        F.size(
            F.concat(
                *(shape.kind for shape in SECRET_PATTERNS if shape.role == "secret")
            )
        )
        > 0
    )
    matches = texts.withColumns(
        {
            shape.kind: _extract_matches(shape, F.lit(True))
            for shape in SECRET_PATTERNS
            if shape not in context_patterns
        }
    )
    matches = matches.withColumns(
        {shape.kind: _extract_matches(shape, has_secret) for shape in context_patterns}
    )
    match_lengths = matches.select(
        "doc_id",
        F.inline(
            F.concat(*map(_match_and_gap_lengths, (*SECRET_PATTERNS, _SCOPE_BREAK)))
        ),
    )

    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = match_lengths.repartition("doc_id").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    valid_matches = with_offsets.filter("valid").withColumn(
        "start", F.col("end") - F.col("length")
    )
    is_break = F.col("kind") == _SCOPE_BREAK.kind
    with_scopes = valid_matches.withColumn(
        "scope",
        F.count_if(is_break).over(Window.partitionBy("doc_id").orderBy("start")),
    )
    return with_scopes.filter(~is_break).select(
        "doc_id", "kind", "role", "weak", "scope", "start", "end"
    )


def _extract_matches(shape: SecretPattern, should_search: Column) -> Column:
    if shape.marks:
        should_search &= reduce(or_, map(F.col("text").contains, shape.marks))
    return F.when(
        should_search, F.regexp_extract_all("text", F.lit(shape.pattern), 0)
    ).otherwise(F.array())


def _match_and_gap_lengths(shape: SecretPattern) -> Column:
    """Return the length of each match of a pattern and the length of the gap since the previous match."""
    matches = F.col(shape.kind)
    gaps = F.when(
        F.size(matches) > 0, F.slice(F.split("text", shape.pattern), 1, F.size(matches))
    ).otherwise(matches)
    return F.transform(
        F.zip_with(
            matches,
            gaps,
            lambda match, gap: F.struct(
                match.alias("match"), F.length(gap).alias("gap")
            ),
        ),
        lambda entry, index: F.struct(
            F.lit(shape.kind).alias("kind"),
            F.lit(shape.role).alias("role"),
            F.lit(shape.weak).alias("weak"),
            index.alias("number"),
            entry["gap"].alias("gap"),
            F.length(entry["match"]).alias("length"),
            entry["match"].rlike(shape.requires).alias("valid"),
        ),
    )


def _filter_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Keep the weak matches that have a complementary match within ``reach`` characters.

    The range join is implemented as an equi-join on fixed-width offset bins. Each bin holds a bounded number
    of matches, so the cost is linear in document length even for a document full of credentials.
    """
    bin_width = 2 * reach + 1

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = F.floor((F.col("start") - margin) / bin_width)
        last_bin = F.floor((F.col("end") + margin) / bin_width)
        return df.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))

    join_condition = F.expr(
        """part.doc_id = other.doc_id AND part.scope = other.scope AND part.stretch = other.stretch
        AND other.start <= part.end + {reach} AND part.start <= other.end + {reach}
        AND (part.role = 'secret') != (other.role = 'secret')""".format(
            reach=int(reach)
        )
    )
    weak_matches = explode_bins(matches.filter("weak"), reach).alias("part")
    all_matches = explode_bins(matches, 0).alias("other")
    return (
        weak_matches.join(all_matches, join_condition, "left_semi")
        .drop("stretch")
        .distinct()
    )
