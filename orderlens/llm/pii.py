"""Detect PII in text: known formats by rule, and other identifiers by bootstrapping from their context.

Valid email addresses, IP addresses, card numbers and phone numbers are the *seeds*. Anything else that looks like an
identifier is a *candidate*. The one or two words before a seed or candidate are its *cues*. Cues and identifiers form
a bipartite graph, in which confidence propagates iteratively from known identifiers to their cues, then to unknown
identifiers. For example, "call me on +1 ..." implies that "call me on 555-0142" is also PII, and that number may
support another cue. To exclude common words, a cue must be followed by an identifier in most of its corpus occurrences.

A value directly after an accepted cue need not look like an identifier: one digit, or a leading ":" or "=", is enough.
Such a *labelled* value is flagged only at that position, since "token 7" says nothing about any other 7.

Only built-in Spark functions are used. Offsets are in code points, and end offsets are exclusive.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    forall,
    greatest,
    inline,
    lag,
    length,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from orderlens.llm.corpus import (
    document_key,
    coalesce_summary,
    materialize_with_metric,
    materialize_summary,
    sanitized_text,
)
from orderlens.operators.joins import fits_broadcast, join_lookup

# Known PII formats. The lookbehinds and possessive quantifiers do not change the matches; they keep matching linear
# and prevent stack overflows on arbitrarily long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)
# Alphanumerics with at least one digit, joined by single separators, or digit groups joined by spaces and parentheses.
_CANDIDATE_PATTERN = r"(?<![\p{L}_.@/(+-])[\p{L}_.@/(+-]*+[0-9](?:[\p{L}0-9]|[_.@/-](?=[\p{L}0-9])|(?<=[0-9])[ ()]{1,2}(?=[0-9]))*+"
_CANDIDATE_LENGTH, _CANDIDATE_DIGITS = 6, 3
# Values that a cue may label. Each pattern is matched separately, so no match hides a nested label and value.
_LABELLED_PATTERNS = {
    "quoted": r"""[:=]\h*+(?:"(?:[^"\\\n]|\\.)*+"|'[^'\n]*+')""",
    "assigned": r"""[:=]\h*+["']?[^\s"':=]++(?:=++(?!\h*+[\p{L}0-9]))?""",
    "with_digit": r"""(?<![^\s"':=])[^\s"':=0-9]*+[0-9](?:(?<=[0-9])[ ()]{1,2}(?=[0-9])|[^\s"'])*+""",
}
_TRAILING_LABEL_PATTERN = r"""\p{L}["']?(?:\h*+[:=#]\s*+|[\h-]*+)["']?\z"""
_OPENING_MARKS, _CLOSING_MARKS, _QUOTES = ":= \t#([{<", ".,;:!?)]}>", "\"'"
_CUE_WORD_PATTERN = r"\p{L}++"
_CONTEXT_CHARACTERS = 80


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a cue. Confidence propagates until convergence, unless ``rounds`` sets a limit.

    At least ``min_focus`` of the cue's occurrences must precede an identifier. The confidences of its distinct
    identifiers must sum to ``min_support`` and average ``min_confidence``, smoothed with one unknown identifier.
    ``trusted_cues`` are always accepted: they label credentials and official numbers, which have no single format.
    """

    rounds: int | None = None
    min_focus: float = 0.5
    min_support: float = 3.0
    min_confidence: float = 0.5
    trusted_cues: tuple[str, ...] = (
        "password",
        "token",
        "api key",
        "passport",
        "iban",
        "ssn",
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(reverse(split(digits, "")), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column, context: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    digit_count = length(digits)
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(kind == "card", when(digit_count.between(14, 19), _passes_luhn(digits)))
        .when(kind == "phone", digit_count.between(10, 15))
        .when(
            kind == DISCOVERED_KIND,
            (length(value) >= _CANDIDATE_LENGTH) & (digit_count >= _CANDIDATE_DIGITS),
        )
        .when(
            kind.isin(*_LABELLED_PATTERNS),
            value.rlike(r"[\p{L}0-9]") & context.rlike(_TRAILING_LABEL_PATTERN),
        )
        .otherwise(value.isNotNull())
    )


def _cue_words(text: Column) -> Column:
    """Extract lowercase words, prepending an empty string so that every word has a predecessor."""
    return array_prepend(regexp_extract_all(lower(text), lit(_CUE_WORD_PATTERN), 0), "")


def _cue_ngrams(previous_word: Column, word: Column) -> Column:
    return array(word, concat(previous_word, lit(" "), word))


def _find_matches(docs: DataFrame) -> DataFrame:
    """Find seeds, candidates and labelled values as ``document``, ``kind``, ``start``, ``end``, ``value`` and ``cues``.

    Splitting the text on a pattern gives the gaps between matches. Offsets are a running sum of gap and match lengths.
    """
    patterns_by_kind = (
        SEED_PATTERNS | {DISCOVERED_KIND: _CANDIDATE_PATTERN} | _LABELLED_PATTERNS
    )
    pattern_map = map_from_arrays(
        lit(list(patterns_by_kind)), lit(list(patterns_by_kind.values()))
    )
    prefiltered_docs = docs.filter(col("text").rlike("[0-9@:=]")).select(
        document_key().alias("document"), sanitized_text()
    )
    doc_patterns = prefiltered_docs.select(
        "*", explode(pattern_map).alias("kind", "pattern")
    )
    gap_match_pairs = arrays_zip(
        split("text", col("pattern")).alias("gap"),
        regexp_extract_all("text", "pattern", 0).alias("value"),
    )
    raw_matches = doc_patterns.select(
        "document", "kind", posexplode(gap_match_pairs).alias("number", "piece")
    ).select(
        "document",
        "kind",
        "number",
        "piece.value",
        length("piece.gap").alias("gap"),
        right("piece.gap", lit(_CONTEXT_CHARACTERS)).alias("before"),
    )
    match_window = Window.partitionBy("document", "kind").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(match_window)
    # An assigned value may itself be the next value's label, as in "login: password=...".
    previous_match = when(
        col("kind") == "assigned", lag(concat("before", "value")).over(match_window)
    )
    context = right(concat_ws("", previous_match, "before"), lit(_CONTEXT_CHARACTERS))
    matches = (
        raw_matches.dropna(subset="value")
        .distinct()
        .withColumns({"end": end, "context": context})
    )
    # A cue applies only to the next value, so discard the context up to the last digit.
    words = _cue_words(regexp_replace("context", r"(?s)^.*[0-9]\p{L}*+", ""))
    cues = when(
        size(words) > 1, _cue_ngrams(element_at(words, -2), element_at(words, -1))
    )
    return matches.filter(_is_valid(col("kind"), col("value"), col("context"))).select(
        "document",
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        "value",
        cues.alias("cues"),
    )


def _resolve_mentions(matches: DataFrame) -> DataFrame:
    """Return the seeds, flagged ``is_seed``, and other matches that overlap no seed. Overlapping seeds count as one."""
    is_seed = col("kind").isin(*SEED_PATTERNS)
    doc_window = Window.partitionBy("document")
    preceding_window = doc_window.orderBy("start", desc("end"), "kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_seed_end = F.max(when(is_seed, col("end"))).over(preceding_window)
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (
        (previous_seed_end > col("start")) | ~is_seed & (next_seed_start < col("end"))
    ).eqNullSafe(True)
    return (
        matches.withColumns({"is_seed": is_seed, "covered": overlaps_seed})
        .filter("NOT covered")
        .drop("covered")
    )


def _count_cue_occurrences(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Count corpus occurrences of the materialized ``cues``. If too large to broadcast, the caller filters afterwards."""
    tokenized = docs.select(_cue_words(sanitized_text()).alias("words"))
    next_words = F.slice("words", 2, size("words")).alias("word")
    bigrams = tokenized.select(
        inline(arrays_zip(col("words").alias("previous"), next_words))
    )
    occurrences = bigrams.select(
        explode(_cue_ngrams(col("previous"), col("word"))).alias("cue")
    )
    if fits_broadcast(cues):
        occurrences = occurrences.join(broadcast(cues), "cue", "left_semi")
    return occurrences.groupBy("cue").count()


def _build_cue_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct (``cue``, ``value``) edges for cues that are trusted or meet the support and focus thresholds."""
    edges = materialize_summary(
        mentions.select(explode("cues").alias("cue"), "value")
        .groupBy("cue", "value")
        .count()
    )
    cue_stats = edges.groupBy("cue").agg(
        count("*").alias("values"), F.sum("count").alias("introductions")
    )
    is_trusted = col("cue").isin(*config.trusted_cues)
    supported_cues = materialize_summary(
        cue_stats.filter((col("values") >= config.min_support) | is_trusted)
    )
    cue_counts = supported_cues.join(
        _count_cue_occurrences(docs, supported_cues.select("cue")), "cue"
    )
    eligible_cues = materialize_summary(
        cue_counts.filter(
            (col("introductions") >= config.min_focus * col("count")) | is_trusted
        )
    )
    return join_lookup(
        edges, eligible_cues.select("cue", "values"), ["cue"], "values"
    ).select("cue", "value")


def _propagate_confidence(
    graph: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each accepted ``cue``, and each linked ``value`` with its ``mentions`` count. Seeds have confidence 1."""
    confidence = col("confidence")
    mention_count = count("*").alias("mentions")
    values = materialize_summary(
        mentions.groupBy("value").agg(
            F.max("is_seed").cast("double").alias("confidence"), mention_count
        )
    )
    accepted_values = values.filter(confidence > 0).withColumn("belief", lit(None))
    is_trusted = col("cue").isin(*config.trusted_cues)
    previous_total = 0
    cue_confidence = when(
        col("support") >= config.min_support, col("support") / (col("values") + 1)
    )
    cues = graph.select("cue", lit(0).alias("values")).limit(0)
    # Confidence is non-decreasing and bounded by 1, so the loop converges.
    for _ in itertools.islice(itertools.count(), config.rounds):
        edges_by_cue = join_lookup(
            graph, accepted_values, ["value"], "mentions", "left"
        ).groupBy("cue")
        cue_stats = edges_by_cue.agg(
            F.sum("confidence").alias("support"), count("*").alias("values")
        )
        scored_cues = cue_stats.withColumn(
            "belief", when(is_trusted, 1.0).otherwise(cue_confidence)
        )
        accepted_cues = coalesce_summary(
            scored_cues.filter(col("belief") >= config.min_confidence)
        )
        cues, total_confidence = materialize_with_metric(accepted_cues, F.sum("belief"))
        if math.isclose(total_confidence, previous_total):
            break
        previous_total = total_confidence
        propagated_scores = (
            join_lookup(graph, cues, ["cue"], "values")
            .groupBy("value")
            .agg(F.max("belief").alias("belief"))
        )
        updated_values = values.join(propagated_scores, "value", "left").withColumn(
            "confidence", greatest("confidence", "belief")
        )
        accepted_values = materialize_summary(updated_values.filter(confidence > 0))
    return cues, accepted_values.dropna(subset="belief")


def _find_labelled_spans(
    matches: DataFrame, cues: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the spans of values directly after an accepted or trusted cue, trimmed of punctuation and quotes."""
    values = matches.filter(col("kind").isin(*_LABELLED_PATTERNS)).withColumn(
        "cue", explode("cues")
    )
    start = col("end") - length(
        ltrim(ltrim("value", lit(_OPENING_MARKS)), lit(_QUOTES))
    )
    end = col("start") + length(
        rtrim(rtrim("value", lit(_CLOSING_MARKS)), lit(_QUOTES))
    )
    is_accepted = col("values").isNotNull() | col("cue").isin(*config.trusted_cues)
    labelled = join_lookup(values, cues, ["cue"], "values", "left").filter(is_accepted)
    return labelled.select("document", start.alias("start"), end.alias("end"))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each group of overlapping spans into one span of kind ``DISCOVERED_KIND``."""
    span_window = Window.partitionBy("document").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("start") >= previous_max_end)
    groups = flagged.withColumn("group", count_if("opens").over(span_window)).groupBy(
        "document", "group"
    )
    return groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).withColumn("kind", lit(DISCOVERED_KIND))


def find_spans(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and PII ``spans``, an array of ``kind``, ``start`` and ``end``.

    Each known format is matched independently, leftmost first without overlap, and invalid matches are dropped.
    Discovered spans have kind ``identifier`` and overlap no other span. Spans are sorted by start, then in
    ``PII_KINDS`` order. Null and empty texts have no spans. Duplicate rows and null ids are processed normally.
    """
    matches = materialize_summary(_find_matches(docs))
    mentions = materialize_summary(_resolve_mentions(matches))
    identifiers = mentions.filter(col("kind").isin(*PII_KINDS))
    cues, accepted_values = _propagate_confidence(
        _build_cue_graph(docs, identifiers, config), identifiers, config
    )
    accepted_mentions = join_lookup(
        identifiers.filter("NOT is_seed"), accepted_values, ["value"], "mentions"
    )
    discovered_spans = _merge_overlapping_spans(
        accepted_mentions.select("document", "start", "end").union(
            _find_labelled_spans(mentions, cues, config)
        )
    )
    spans = matches.filter(col("kind").isin(*SEED_PATTERNS)).unionByName(
        discovered_spans, allowMissingColumns=True
    )
    sortable_span = struct(
        "start",
        array_position(lit(list(PII_KINDS)), col("kind")).alias("precedence"),
        "kind",
        "end",
    )
    spans_by_doc = materialize_summary(
        spans.groupBy("document").agg(
            sort_array(collect_list(sortable_span)).alias("spans")
        )
    )
    output_spans = transform(
        "spans",
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    joined = docs.select(document_key().alias("document")).join(
        spans_by_doc, "document", "left"
    )
    return joined.select(
        "document.doc_id", coalesce(output_spans, array()).alias("spans")
    )
