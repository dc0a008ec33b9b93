"""Licence detection using the Dice coefficient of word bigrams. No Python runs on executors.

A licence is usually a small part of a document, so each sentence, line and short run of paragraphs is
compared separately. Two exact filters prune the candidates. A passage can reach a coefficient ``d`` only if
the template's size is within a factor ``(2 - d) / d`` of its own, and only if it contains one of the
template's anchors: a subset of its bigrams chosen so that the rest cannot reach the threshold alone.

A notice may also be embedded in an arbitrarily long sentence, so each template is also compared with
every sliding window of the same length around its anchors.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import select_texts_by_id
from tripmill.llm.license_templates import TEMPLATES

DICE_PERCENT = 80
MAX_PARAGRAPHS = 4

# Paragraphs are separated by a line with no letters or digits, such as a blank comment line.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n[^\p{L}\p{N}]*+"
_SENTENCE_BREAK = r"[.!?]\s+"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = DICE_PERCENT,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the best ``dice`` score and its ``paragraph``.

    ``templates`` are (licence, text) pairs, each up to ``MAX_PARAGRAPHS`` paragraphs long. Matching ignores
    case, punctuation and layout. Each passage is assigned its most similar licence, with ties broken by
    ascending name. Among overlapping paragraph runs, the one sharing the most bigrams with its template is
    kept, so a licence is not also reported as a shorter one that it extends. The same rule applies to
    sliding windows, which are used only where no passage match already covers their text.

    Null and empty texts have no matches. Rows with a null id are dropped, and duplicate ids are resolved by
    taking the maximum text. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    templates_df = _template_words(docs.sparkSession, templates)
    tokenized_templates = [(row.license, row.words) for row in templates_df.collect()]
    has_anchor = partial(
        _contains_any_bigram,
        bigrams=_select_anchor_bigrams(
            (words for _, words in tokenized_templates), percent
        ),
    )
    texts_df = select_texts_by_id(docs).filter(has_anchor(_words("text")))
    passages_df = _extract_passages(texts_df, has_anchor).withColumn(
        "wording", F.array_join("words", " ")
    )
    size = F.col("size")
    template_size = F.col("template_size")
    size_filter = (200 - percent) * F.least(
        size, template_size
    ) >= percent * F.greatest(size, template_size)
    # The templates originate on the driver, so they are small enough to broadcast.
    template_bigrams_df = F.broadcast(
        _explode_bigrams(templates_df).withColumnRenamed("size", "template_size")
    )
    shared_df = (
        _explode_bigrams(passages_df)
        .join(template_bigrams_df, "bigram")
        .filter(size_filter)
    )

    passage_keys = ["doc_id", "paragraph", "paragraphs", "number"]
    overlaps_df = shared_df.groupBy(
        *passage_keys, "wording", "size", "template", "license", "template_size"
    ).count()
    similar_df = overlaps_df.filter(
        200 * F.col("count") >= percent * (size + template_size)
    )
    scored_df = similar_df.withColumn(
        "dice", 2 * F.col("count") / (size + template_size)
    )
    closest_df = _first_row_per_key(
        scored_df.repartition("doc_id"), passage_keys, F.desc("dice"), "license"
    )
    passage_matches_df = _suppress_overlapping_runs(closest_df).join(
        F.broadcast(templates_df.drop("license")), "template"
    )
    matches_df = _merge_passage_and_window_matches(
        passage_matches_df,
        _find_matching_windows(texts_df, tokenized_templates, percent),
    )
    best_matches_df = _first_row_per_key(
        matches_df, ["doc_id", "license"], F.desc("dice"), "paragraph"
    )
    return best_matches_df.select("doc_id", "license", "dice", "paragraph")


def _words(text: Column | str) -> Column:
    """Tokenize into lowercase words, normalizing 'licence' to 'license' and stripping '.0' from versions."""
    normalized = F.regexp_replace(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"\.0\b", ""
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _make_bigrams(words: str) -> Column:
    num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Replace ``words`` with one row per distinct ``bigram``, adding the distinct count as ``size``."""
    bigrams = _make_bigrams("words")
    bigrams_df = df.withColumn("words", F.array_distinct(bigrams)).withColumn(
        "size", F.size("words").cast("long")
    )
    return bigrams_df.withColumn("bigram", F.explode_outer("words")).drop("words")


def _template_words(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    exploded = F.posexplode(
        F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    )
    pairs_df = spark.range(1, numPartitions=1).select(
        exploded.alias("template", "pair")
    )
    return pairs_df.select(
        "template",
        F.col("pair")[0].alias("license"),
        _words(F.col("pair")[1]).alias("words"),
    )


def _select_anchor_bigrams(
    templates: Iterable[list[str]], percent: int
) -> set[tuple[str, str]]:
    """Select bigrams so that every match contains at least one. Prefer long ones, which are rare in other text."""
    anchors: set[tuple[str, str]] = set()
    for words in templates:
        bigrams = set(pairwise(words))
        remaining = sorted(
            bigrams - anchors, key=lambda bigram: (len("".join(bigram)), bigram)
        )
        while remaining and (200 - percent) * len(remaining) >= percent * len(bigrams):
            anchors.add(remaining.pop())
    return anchors


def _contains_any_bigram(words: Column, bigrams: set[tuple[str, str]]) -> Column:
    """Check whether ``words`` contains any of ``bigrams``, concatenating a pair only if its first word matches."""
    first_words = sorted({first for first, _ in bigrams})
    bigram_strings = sorted(map(" ".join, bigrams))

    def contains_bigram(word_array: Column) -> Column:
        def starts_bigram(word: Column, index: Column) -> Column:
            return word.isin(first_words) & F.concat_ws(
                " ", word, F.get(word_array, index + 1)
            ).isin(bigram_strings)

        return F.size(F.filter(word_array, starts_bigram)) > 0

    # Bind the array to a lambda argument so that it is evaluated once instead of once per word.
    return F.exists(F.array(words), contains_bigram)


def _extract_passages(
    texts_df: DataFrame, has_anchor: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``words`` of each paragraph run, line and sentence that contains an anchor.

    ``paragraph`` is the start index and ``paragraphs`` is the run length, or 0 for lines and sentences.
    """
    blocks = F.col("blocks")
    block_slices = F.transform(
        blocks, lambda _, index: F.slice(blocks, index + 1, MAX_PARAGRAPHS)
    )
    runs_df = texts_df.select(
        "doc_id", F.split("text", _PARAGRAPH_BREAK).alias("blocks")
    ).select("doc_id", F.posexplode(block_slices).alias("paragraph", "blocks"))
    lines = F.split(blocks[0], "\n")
    line_sentences = F.flatten(
        F.transform(lines, lambda line: F.split(line, _SENTENCE_BREAK))
    )
    fragments = F.array_except(
        F.concat(lines, line_sentences, F.split(blocks[0], _SENTENCE_BREAK)),
        F.slice(blocks, 1, 1),
    )
    run_texts = F.transform(
        blocks, lambda _, index: F.array_join(F.slice(blocks, 1, index + 1), " ")
    )
    exploded = F.posexplode(F.concat(run_texts, fragments)).alias("number", "text")
    passages_df = runs_df.select(
        "doc_id", "paragraph", F.size(blocks).alias("runs"), exploded
    )
    run_length = (
        F.when(F.col("number") < F.col("runs"), F.col("number") + 1)
        .otherwise(0)
        .alias("paragraphs")
    )
    tokenized_df = passages_df.select(
        "doc_id", "paragraph", run_length, "number", _words("text").alias("words")
    )
    return tokenized_df.filter(has_anchor(F.col("words")))


def _suppress_overlapping_runs(matches_df: DataFrame) -> DataFrame:
    """Drop paragraph runs that overlap a better match, ranked by shared bigram count and then Dice score."""
    start = F.col("paragraph")
    end = F.col("paragraph") + F.col("paragraphs")
    score = F.struct("count", "dice")
    run = F.when(
        end > start,
        F.struct(start.alias("first"), end.alias("end"), score.alias("merit")),
    )
    window_spec = (
        Window.partitionBy("doc_id")
        .orderBy("paragraph")
        .rangeBetween(-MAX_PARAGRAPHS, MAX_PARAGRAPHS)
    )
    is_outranked = F.exists(
        "nearby",
        lambda other: (other.first < end) & (start < other.end) & (other.merit > score),
    )
    return matches_df.withColumn(
        "nearby", F.collect_list(run).over(window_spec)
    ).filter((end == start) | ~is_outranked)


def _index_templates_by_anchor(
    templates: Sequence[tuple[str, list[str]]], percent: int
) -> list[dict]:
    """Build an entry per template with its own anchors (``cues``), preferring bigrams in the fewest templates."""
    template_bigrams = [
        (name, list(map(" ".join, pairwise(words)))) for name, words in templates
    ]
    frequencies = Counter(
        bigram for _, bigrams in template_bigrams for bigram in set(bigrams)
    )
    entries = []
    for name, bigrams in template_bigrams:
        ranked_bigrams = sorted(
            set(bigrams), key=lambda bigram: (frequencies[bigram], -len(bigram), bigram)
        )
        min_overlap = -(-percent * len(ranked_bigrams) // (200 - percent))
        anchors = ranked_bigrams[: len(ranked_bigrams) - min_overlap + 1]
        entries.append(
            {
                "license": name,
                "known": ranked_bigrams,
                "length": len(bigrams),
                "cues": anchors,
            }
        )
    return entries


def _extract_anchor_contexts(
    texts_df: DataFrame, anchors: set[str], radius: int
) -> DataFrame:
    """Return each anchor occurrence (``cue``) with its bigram index (``at``) and context bigrams (``nearby``).

    The context starts at ``offset``. ``paragraph_of`` holds the paragraph in which each context bigram starts.
    """
    blocks_df = texts_df.select(
        "doc_id", F.transform(F.split("text", _PARAGRAPH_BREAK), _words).alias("blocks")
    )
    paragraph_ids = F.transform(
        "blocks", lambda block, index: F.array_repeat(index, F.size(block))
    )
    words_df = blocks_df.select(
        "doc_id",
        F.flatten("blocks").alias("words"),
        F.flatten(paragraph_ids).alias("numbers"),
    )
    bigrams_df = words_df.select(
        "doc_id", "numbers", _make_bigrams("words").alias("bigrams")
    )
    positions = F.array_compact(
        F.transform(
            "bigrams", lambda bigram, index: F.when(bigram.isin(sorted(anchors)), index)
        )
    )
    anchor_pos = F.col("at")
    offset = F.greatest(F.col("at") - radius, F.lit(0))
    return bigrams_df.withColumn("at", F.explode_outer(positions)).select(
        "doc_id",
        "at",
        F.get("bigrams", anchor_pos).alias("cue"),
        offset.alias("offset"),
        F.slice("bigrams", offset + 1, 2 * radius).alias("nearby"),
        F.slice("numbers", offset + 1, 2 * radius).alias("paragraph_of"),
    )


def _find_matching_windows(
    texts_df: DataFrame, templates: Sequence[tuple[str, list[str]]], percent: int
) -> DataFrame:
    """Match template-length sliding windows, dropping any that overlap a better match for another licence."""
    entries = _index_templates_by_anchor(templates, percent)
    radius = max((template["length"] for template in entries), default=0)
    schema = "array<struct<license: string, known: array<string>, length: int, cues: array<string>>>"
    exploded = F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    anchor_index_df = (
        texts_df.sparkSession.range(1, numPartitions=1)
        .select(exploded)
        .withColumn("cue", F.explode("cues"))
    )
    anchors = {anchor for template in entries for anchor in template["cues"]}
    hits_df = _extract_anchor_contexts(texts_df, anchors, radius).join(
        F.broadcast(anchor_index_df), "cue"
    )

    anchor_pos = F.col("at") - F.col("offset")
    start = F.col("start")
    shared = F.col("shared")
    starts = F.sequence(
        F.greatest(anchor_pos - F.col("length") + 1, F.lit(0)), anchor_pos
    )
    # A text shorter than the template is treated as a single window.
    is_valid_start = (start == 0) | (start + F.col("length") <= F.size("nearby"))
    window = F.slice("nearby", start + 1, F.col("length"))
    windows_df = hits_df.withColumn("start", F.explode(starts)).filter(is_valid_start)
    overlap = F.size(shared)
    total_size = F.size(F.array_distinct(window)) + F.size("known")
    similar_df = windows_df.withColumn(
        "shared", F.array_intersect(window, "known")
    ).filter(200 * overlap >= percent * total_size)
    first, last = (
        start + F.array_position(window, F.element_at(shared, index)).cast("int") - 1
        for index in (1, -1)
    )
    scored_df = similar_df.select(
        "doc_id",
        "license",
        "shared",
        (2 * overlap / total_size).alias("dice"),
        F.get("paragraph_of", first).alias("paragraph"),
        (F.col("offset") + first).alias("first"),
        (F.col("offset") + last).alias("last"),
    )
    return _suppress_overlapping_windows(
        scored_df.repartition("doc_id").distinct(), radius
    )


def _suppress_overlapping_windows(windows_df: DataFrame, radius: int) -> DataFrame:
    rank = F.struct(
        (-F.size("shared")).alias("count"), (-F.col("dice")).alias("dice"), "license"
    )
    window_spec = (
        Window.partitionBy("doc_id").orderBy("first").rangeBetween(-radius, radius)
    )
    nearby_matches = F.collect_list(
        F.struct("license", "first", "last", rank.alias("rank"))
    ).over(window_spec)

    def is_suppressed_by(other: Column) -> Column:
        overlaps = (other.first <= F.col("last")) & (F.col("first") <= other.last)
        return overlaps & (other.license != F.col("license")) & (other.rank < rank)

    return windows_df.withColumn("rivals", nearby_matches).filter(
        ~F.exists("rivals", is_suppressed_by)
    )


def _merge_passage_and_window_matches(
    passage_matches_df: DataFrame, window_matches_df: DataFrame
) -> DataFrame:
    """Union passage and window matches, dropping windows already covered by a passage.

    A passage covers a window if it contains all the window's shared bigrams and its template contains most of them.
    """
    match_cols = ["doc_id", "license", "dice", "paragraph"]
    paragraph = F.col("paragraph")
    end = paragraph + F.greatest("paragraphs", F.lit(1))
    passage = F.struct(
        end.alias("end"),
        _make_bigrams("wording").alias("own"),
        _make_bigrams("words").alias("known"),
    )
    passages_df = passage_matches_df.withColumn(
        "wording", F.split("wording", " ")
    ).select(*match_cols, passage.alias("passage"))
    combined_df = passages_df.unionByName(
        window_matches_df.select(*match_cols, "shared"), allowMissingColumns=True
    )
    window_spec = (
        Window.partitionBy("doc_id")
        .orderBy("paragraph")
        .rangeBetween(1 - MAX_PARAGRAPHS, 0)
    )

    def is_covered_by(other: Column) -> Column:
        contains_shared = (paragraph < other.end) & (
            F.size(F.array_except("shared", other.own)) == 0
        )
        return contains_shared & (
            2 * F.size(F.array_intersect("shared", other.known)) > F.size("shared")
        )

    with_passages_df = combined_df.withColumn(
        "passages", F.collect_set("passage").over(window_spec)
    )
    return with_passages_df.filter(
        F.col("shared").isNull() | ~F.exists("passages", is_covered_by)
    ).select(match_cols)


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
