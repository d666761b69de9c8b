"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in functions.

Each benchmark item is split into sliding windows of words, and each window is represented as a set of shingles
with their offsets. A document span that contains r of a window's n shingles must contain at least one of any
n - r + 1 of them, so only that many (the rarest in the corpus) are joined. An exact match needs just one.
Each shingle match determines a candidate's start position, length and position filters prune candidates that
do not fit the document, and the rest are verified against the actual words. Hashes are only used for
candidate generation, so collisions cannot cause false positives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.llm.text import document_key, index_range, exclude_by_key, split_words
from outskirts.operators.skew import LookupTable, salted_join
from outskirts.params import parse_positive_int, validate_fraction
from outskirts.workspace import materialize, materialize_with_metrics

# Matches runs of ASCII characters other than digits and lowercase letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

# Corpus shingles are prefiltered with a broadcast Bloom filter of at most 2**20 64-bit words, regardless of benchmark
# size. With ten million benchmark shingles, the false positive rate is still only about 5%.
SIEVE_BITS = 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` per document row, given benchmark rows ``item_id, text``.

    An item shorter than ``window_words`` words forms a single window. A window matches a document span of the
    same length if at least a ``containment`` fraction of its shingles appear at the same offsets. ``spans``
    holds the merged matches as word ranges ``[start, end)``, ``n_hit`` is their total length, and
    ``item_ids`` lists the distinct items with a matching window, sorted as strings.

    Null and empty texts have no words and never match. Items with a null ID can match but are omitted from
    ``item_ids``. Duplicate rows and rows with a shared or null ``doc_id`` are each evaluated on their own text.
    """
    item_windows, word_counts, matches = _find_window_matches(
        documents, benchmark, window_words, shingle_words, containment
    )
    item_matches = salted_join(
        matches.select("key", "window").distinct(), item_windows, ["window"]
    )
    item_ids_by_key = item_matches.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contamination = _merge_spans(matches).join(item_ids_by_key, "key")
    return word_counts.join(contamination, "key", "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "nvl(n_hit, 0L) AS n_hit",
        "nvl(spans, array()) AS spans",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a match, preserving all columns."""
    _, _, matches = _find_window_matches(
        documents, benchmark, window_words, shingle_words, containment
    )
    return exclude_by_key(documents, matches.select("key").distinct())


def _find_window_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark item windows, document word counts and verified matches.

    Their columns are ``item_id, window``, ``doc_id, key, n_words`` and ``key, start, length, window``, respectively.
    """
    item_windows = materialize(
        _extract_item_windows(
            benchmark, parse_positive_int("window_words", window_words)
        )
    )
    windows, metrics = materialize_with_metrics(
        _build_window_metadata(
            item_windows,
            parse_positive_int("shingle_words", shingle_words),
            validate_fraction("containment", containment),
        ),
        widths=F.collect_set("width"),
    )
    widths = sorted(metrics["widths"]) or [shingle_words]
    shingles = _explode_shingles(windows, widths).filter(
        "span = width AND shingle IS NOT NULL"
    )
    shingles = shingles.drop("span").withColumnRenamed("position", "at")

    texts = documents.select("doc_id", document_key(), "text")
    word_counts, shingle_matches = _scan(texts, shingles, widths)
    candidates = (
        salted_join(
            shingle_matches,
            materialize(_select_prefix_shingles(shingles, shingle_matches)),
            ["shingle"],
        )
        .withColumn("start", F.col("position") - F.col("at"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .groupBy("key")
        .agg(
            F.collect_set(
                F.struct("start", "length", "width", "n_needed", "window")
            ).alias("candidates")
        )
    )
    return (
        item_windows,
        word_counts,
        materialize(_verify_candidates(texts, materialize(candidates))),
    )


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), split_words("text", SEPARATOR).alias("words")
    )
    n_windows = F.greatest(
        F.size("words") - window_words + 1, F.least(F.size("words"), F.lit(1))
    )
    windows = F.transform(
        index_range(n_windows),
        lambda start: F.array_join(F.slice("words", start + 1, window_words), " "),
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_window_metadata(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return distinct windows with their ``length`` and shingle ``width`` in words and minimum matching shingle count."""
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least("length", F.lit(shingle_words)))
        .withColumn(
            "n_needed",
            F.expr(f"int(ceil((length - width + 1) * {containment:.12f}BD))"),
        )
    )


def _explode_shingles(tokenized: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``words`` into one ``shingle`` hash per ``position`` and shingle width (``span``) in ``widths``.

    The hash is null if the shingle extends past the end of the text. Texts with no words have a null position.
    """
    shifted_words = (
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(max(widths))
    )
    # Zip and explode support codegen, whereas a higher-order function over the positions would be interpreted.
    exploded = tokenized.select(
        "*", F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "ahead")
    ).drop("words")
    word_columns = [f"ahead.word_{offset}" for offset in range(max(widths))]
    shingle_exprs = (
        f"({width} AS span, nvl2({word_columns[width - 1]}, xxhash64({', '.join(word_columns[:width])}), NULL))"
        for width in widths
    )
    return exploded.selectExpr(
        "*", f"inline(array({', '.join(shingle_exprs)})) AS (span, shingle)"
    ).drop("ahead")


def _scan(
    texts: DataFrame, shingles: DataFrame, widths: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Scan the corpus once and return per-row word counts and the shingles that pass the benchmark's Bloom filter."""
    tokenized = texts.select(
        "doc_id", "key", split_words("text", SEPARATOR).alias("words")
    )
    corpus_shingles = _explode_shingles(
        tokenized.withColumn("n_words", F.size("words")), widths
    )
    slot = F.shiftrightunsigned("shingle", 64 - SIEVE_BITS).alias("slot")
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = materialize(
        shingles.groupBy(slot).agg(F.expr(f"bit_or({bitmask_expr}) AS mask"))
    )
    probed = corpus_shingles.withColumn("slot", slot).join(
        F.broadcast(bloom_filter), "slot", "left"
    )
    probed = probed.withColumn(
        "passes", F.expr(f"(({bitmask_expr}) & ~mask) = 0")
    ).drop("slot", "mask")
    is_first_shingle = f"span = {widths[0]} AND nvl(position, 0) = 0"
    scanned = materialize(probed.filter(f"passes OR {is_first_shingle}"))
    shingle_matches = scanned.filter("passes").select(
        "key", "n_words", "position", "shingle"
    )
    return (
        scanned.filter(is_first_shingle).select("doc_id", "key", "n_words"),
        shingle_matches,
    )


def _select_prefix_shingles(
    shingles: DataFrame, shingle_matches: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles (allowed mismatches + 1), then drop those absent from the corpus."""
    shingle_counts = shingles.join(
        shingle_matches.groupBy("shingle").count(), "shingle", "left"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "at")
    )
    in_prefix = "rarity <= (length - width + 1) - n_needed + 1"
    return (
        shingle_counts.withColumn("rarity", frequency_rank)
        .filter(f"{in_prefix} AND count > 0")
        .drop("rarity", "count")
    )


def _verify_candidates(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that match the actual words. Only documents with candidates are tokenized again."""
    candidate_docs = (
        LookupTable(candidates.select("key"))
        .join(texts, ["key"], "left_semi", unique=True)
        .join(candidates, "key")
    )
    tokenized = candidate_docs.select(
        "key",
        "candidates",
        F.explode(F.array(split_words("text", SEPARATOR))).alias("words"),
    )
    candidate_spans = "transform(candidates, c -> struct(c AS candidate, slice(words, c.start + 1, c.length) AS seen))"
    n_shared = "size(filter(sequence(1, length - width + 1), i -> slice(seen, i, width) = slice(sought, i, width)))"
    return (
        tokenized.selectExpr("key", f"inline({candidate_spans})")
        .selectExpr(
            "key", "seen", "candidate.*", "split(candidate.window, ' ') AS sought"
        )
        .filter(f"seen = sought OR {n_shared} >= n_needed")
        .select("key", "start", "length", "window")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    position_window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.selectExpr("key", "start", "start + length AS end")
        .withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("span", F.count_if("opens").over(position_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
