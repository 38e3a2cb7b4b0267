"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

Lines are normalised to their lower-cased words, and exact duplicates are reduced to their first occurrence. Each
remaining line gets a SimHash of its distinct words. Lines whose fingerprints are within a Hamming radius, derived from
the similarity threshold, are linked if they pass an edit-distance check, and the first line of each connected component
is kept. One edit can change the whole fingerprint of a short line, so short lines are also compared with each other by
edit distance alone.

Lines that share a 32-bit block are first compared with the earliest line in that bucket, which connects most of a
near-duplicate cluster in linear time. The radius is too wide for blocking alone, so each fingerprint is then compared
with all those of compatible length in other clusters. This finds every pair within the radius, but takes quadratic
time. Disk usage stays proportional to the corpus: the search runs in bounded passes, each pass frees its shuffle files,
and candidate pairs are verified in the task that generates them, so only matches are written.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_repeat,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from feedgate.functions.columns import explode_entries, sum_of
from feedgate.llm.components import connected_components
from feedgate.llm.frames import document_key, join_stored, evaluate_once, store
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import scratch_folder

BLOCK_BITS = 32
# Lines with at most this many words are compared regardless of their fingerprints.
FEW_WORDS = 8
# Approximate number of similar-length lines per tile. Tiling does not affect which pairs match.
TILE_ROWS = 16_384
_TILE_CHARS = 2**24
# Each pass shuffles about this fraction of the total bytes, or MIN_PASS_BYTES if larger. Neither affects the matches.
_PASS_SHARE = 0.75
MIN_PASS_BYTES = 192 * 2**20
_BYTES_BESIDE_TEXT = 128
# Numeric values per pack of lines in one comparison. With many more, the JVM may leave the loop unoptimised.
_PACK_NUMBERS = 16
# The radius is this many standard deviations above the mean Hamming distance at the similarity threshold.
_RADIUS_DEVIATIONS = 5
_WORD = r"[\p{L}\p{M}\p{N}]+"
# Edit distance costs O(line length * allowed edits), so smaller thresholds are tried first.
_QUICK_EDIT_LIMITS = (16, 128, 1024)
# As a prefilter, a line is split into chunks, which are searched for in the other line one segment at a time.
_PIECE_CHARS = 3
_STRETCH_CHARS = 30


def drop_duplicate_lines(
    documents: DataFrame, min_similarity: float = 0.8, blocks: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the zero-based ``removed_lines`` and the deduplicated ``text`` for each row.

    Lines are split on LF and kept verbatim. The first occurrence is chosen by id (nulls last), then line number.
    Similarity is 1 - edit distance / length of the longer line, after normalisation. More ``blocks`` give a more
    accurate estimate of word overlap. A near duplicate with more than ``FEW_WORDS`` words can be missed if its edits
    affect a much larger fraction of its words than of its characters. Lines without a letter or digit are always kept.
    Null text stays null and has no lines. Rows with the same id and text count as one document and all get its result.
    """
    texts = documents.select("doc_id", document_key().alias("key"), "text")
    with scratch_folder(documents.sparkSession) as scratch:
        distinct_lines = store(line_fingerprints(texts, blocks), scratch)
        clusters = _cluster_lines(distinct_lines, min_similarity, blocks, scratch)
        first_occurrences = clusters.groupBy("group").agg(F.min("place").alias("place"))
        duplicates = store(
            clusters.join(first_occurrences, "place", "anti").select("place"), scratch
        )
        retained = join_stored(
            distinct_lines.select("place"), duplicates, ["place"], "anti"
        )
        retained = store(
            retained.groupBy("place.key").agg(
                collect_list("place.line_no").alias("kept")
            )
        )

    lines = col("lines")
    removed = col("removed_lines")
    line_nos = sequence(lit(0), array_size(lines) - 1)
    duplicate_nos = F.filter(
        array_except(line_nos, coalesce("kept", array())),
        lambda i: lines[i].rlike(_WORD),
    )
    deduped_text = array_join(
        transform(array_except(line_nos, removed), lambda i: lines[i]), "\n"
    )
    return (
        join_stored(texts, retained, ["key"], "left", 4 * size("kept"))
        .withColumn("lines", evaluate_once(split("text", "\n")))
        .withColumn("removed_lines", coalesce(duplicate_nos, array()))
        .select(
            "doc_id",
            zeroifnull(array_size(lines)).alias("n_lines"),
            removed,
            deduped_text.alias("text"),
        )
    )


def line_fingerprints(texts: DataFrame, blocks: int) -> DataFrame:
    """Return each distinct normalised ``line``, its first ``place`` (``key``, ``line_no``), sizes and ``simhash``."""
    lines = texts.select(
        "key.*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn(
        "line", evaluate_once(_normalise_line(col("line")))
    ).filter(col("line") != "")
    # Identify each line by a 128-bit hash so the sort and aggregations below use numeric keys.
    lines = lines.withColumns(
        {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    )
    occurrence = row_number().over(
        Window.partitionBy("high", "low").orderBy("id", "digest", "line_no")
    )
    distinct_lines = lines.withColumn("occurrence", occurrence).filter(
        col("occurrence") == 1
    )
    distinct_lines = distinct_lines.withColumns(
        {"n_chars": F.length("line"), "n_words": size(split("line", " "))}
    )

    keys = ["high", "low", "id", "digest", "line_no", "n_chars", "n_words"]
    words = distinct_lines.select(
        *keys, posexplode(array_distinct(split("line", " "))).alias("word_no", "word")
    )
    hashes = words.withColumns(
        {f"hash_{block}": xxhash64("word", lit(block)) for block in range(blocks)}
    )
    # Each sum packs eight one-byte bit counters, so a line's words are aggregated in batches that cannot overflow them.
    votes = hashes.groupBy(*keys, F.expr("word_no div 127")).agg(
        *[
            F.expr(
                f"sum(shiftright(hash_{block}, {shift}) & {0x0101010101010101}) AS votes_{block}_{shift}"
            )
            for block, shift in product(range(blocks), range(BLOCK_BITS // 8))
        ],
        count("*").alias("voters"),
    )
    # One row per block keeps the generated code small enough for the JVM to compile.
    per_block = explode_entries(
        {"block": block}
        | {
            f"votes_{shift}": col(f"votes_{block}_{shift}")
            for shift in range(BLOCK_BITS // 8)
        }
        for block in range(blocks)
    )
    block_hashes = (
        votes.select(*keys, "voters", per_block)
        .groupBy(*keys, "block")
        .agg(_majority_bits().alias("bits"))
    )
    simhash = array(
        *[F.max(when(col("block") == block, col("bits"))) for block in range(blocks)]
    )
    position = struct(struct("id", "digest").alias("key"), "line_no").alias("place")
    fingerprints = block_hashes.groupBy(keys).agg(simhash.alias("simhash"))
    # Both sides of the join reuse the shuffle above.
    with_text = distinct_lines.select("high", "low", "line").join(
        fingerprints.hint("merge"), ["high", "low"]
    )
    return with_text.select(position, "n_chars", "n_words", "simhash", "line")


def hamming_radius(min_similarity: float, n_bits: int) -> int:
    """Return the maximum Hamming distance to allow for lines that share ``min_similarity`` of their words.

    The word overlap is the cosine of the angle between the lines, and each bit differs with probability angle / pi.
    """
    flip_prob = math.acos(min_similarity) / math.pi
    return math.ceil(
        n_bits * flip_prob
        + _RADIUS_DEVIATIONS * math.sqrt(n_bits * flip_prob * (1 - flip_prob))
    )


def _normalise_line(line: Column) -> Column:
    return concat_ws(" ", regexp_extract_all(lower(line), lit(_WORD), 0))


def _majority_bits() -> Column:
    """Aggregate word votes into a block's majority bits, stored in the low 16 bits of each 32-bit lane.

    Each sum accumulates two byte counters, one per lane. The bias makes a count carry into bit 30 if it is a majority.
    """
    lane_ones, bits = 2**32 + 1, []
    bias = f"({2**30 - 1} - shiftright(sum(voters), 1)) * {lane_ones}"
    for shift, byte in product(range(BLOCK_BITS // 8), range(4)):
        counts = f"sum(shiftright(votes_{shift}, {8 * byte}) & {0xFF * lane_ones})"
        bits.append(
            f"shiftright(({counts} + {bias}) & {lane_ones << 30}, {30 - len(bits)})"
        )
    return F.expr(" | ".join(bits))


def _cluster_lines(
    lines: DataFrame, min_similarity: float, blocks: int, scratch: TemporaryFolder
) -> DataFrame:
    """Return the cluster label (``group``) for each line position (``place``) that has a near duplicate."""
    # A block uses the low 16 bits of each 32-bit lane, so two blocks fit in one long.
    hash_cols = {
        f"bits_{block}": F.expr(
            f"simhash[{block}] | shiftleft(zeroifnull(get(simhash, {block + 1})), 16)"
        )
        for block in range(0, blocks, 2)
    }
    lines = lines.withColumns(hash_cols)
    edge_cols = least("place", "other_place").alias("a"), greatest(
        "place", "other_place"
    ).alias("b")
    radius = hamming_radius(min_similarity, blocks * BLOCK_BITS)
    is_within_radius = (
        _popcount(f"{name} ^ other_{name}" for name in hash_cols) <= radius
    )

    def hamming_prefilter(prefix: str) -> Column:
        return (
            _popcount_lower_bound(
                [f"{prefix}{name} ^ other_{name}" for name in hash_cols]
            )
            <= radius
        )

    buckets = array(*[col("simhash")[block] + (block << 48) for block in range(blocks)])
    members = lines.select("place", *hash_cols, explode(buckets).alias("bucket"))
    shared_buckets = store(
        members.groupBy("bucket").count().filter(col("count") > 1).select("bucket"),
        scratch,
    )
    members = store(join_stored(members, shared_buckets, ["bucket"], "semi"), scratch)
    representatives = members.groupBy("bucket").agg(
        F.min(struct(*_alias_as_other(["place", *hash_cols]))).alias("other")
    )
    candidates = join_stored(
        members, store(representatives.select("bucket", "other.*"), scratch), ["bucket"]
    )
    pairs = candidates.filter(is_within_radius & (col("place") != col("other_place")))
    pairs = store(pairs.select(*edge_cols).distinct(), scratch)
    line_texts = store(
        join_stored(
            lines.select("place", "line"),
            _explode_pair_positions(pairs).distinct(),
            ["place"],
            "semi",
        ),
        scratch,
    )
    bucket_edges = store(
        _filter_similar_pairs(
            pairs.repartition(_estimate_task_count(pairs)), line_texts, min_similarity
        ),
        scratch,
    )
    initial_clusters = connected_components(bucket_edges, scratch)

    def find_edges(
        df: DataFrame,
        prefilter: Callable[[str], Column],
        prefilter_cols: list[str],
        verify: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        df = initial_clusters.relabel(df.withColumn("family", col("place")), "family")
        df = df.withColumn("family", xxhash64("family"))
        return _find_pairs_by_length(
            df, prefilter, prefilter_cols, min_similarity, scratch, verify
        )

    def verify_simhash_pairs(pairs: DataFrame) -> DataFrame:
        # If Spark merged the cheap upstream filters with this check, they would no longer be compiled.
        texts = evaluate_once(col("line")).alias("line_a"), col("other_line").alias(
            "line_b"
        )
        return _filter_similar_texts(
            pairs.filter(is_within_radius).select(*edge_cols, *texts), min_similarity
        )

    def verify_short_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            _is_within_edit_distance(col("line"), col("other_line"), col("allowed"))
        ).select(*edge_cols)

    simhash_edges = find_edges(
        lines.select("place", "n_chars", "line", *hash_cols),
        hamming_prefilter,
        list(hash_cols),
        verify_simhash_pairs,
    )
    short_lines = lines.filter(col("n_words") <= FEW_WORDS).select(
        "place", "n_chars", "line"
    )
    histogram_cols = _char_histogram("line")

    def histogram_prefilter(prefix: str) -> Column:
        return _count_surplus_chars(list(histogram_cols), prefix) <= col(
            f"{prefix}allowed"
        )

    short_line_edges = find_edges(
        store(short_lines.withColumns(histogram_cols), scratch),
        histogram_prefilter,
        [*histogram_cols, "allowed"],
        verify_short_pairs,
    )
    cross_cluster_edges = simhash_edges.union(short_line_edges)
    merged_clusters = connected_components(
        initial_clusters.relabel(cross_cluster_edges, "a", "b"), scratch
    )

    positions = store(
        _explode_pair_positions(bucket_edges.union(cross_cluster_edges)).distinct(),
        scratch,
    ).withColumn("group", col("place"))
    return merged_clusters.relabel(
        initial_clusters.relabel(positions, "group"), "group"
    )


def _char_histogram(line_col: str) -> dict[str, Column]:
    """Build a 32-bin character histogram. Each bin is one byte holding a unary count that saturates at eight."""
    bins = f"transform(split({line_col}, ''), letter -> pmod(ascii(letter), 32))"
    increment = f"tally | (shiftleft(tally, 1) | {0x0101010101010101}) & shiftleft(255L, 8 * (kind % 8))"
    return {
        f"tally_{part}": F.expr(
            f"aggregate({bins}, 0L, (tally, kind) -> if(kind >> 3 = {part}, {increment}, tally))"
        )
        for part in range(4)
    }


def _count_surplus_chars(histogram_cols: list[str], prefix: str = "") -> Column:
    """Count the characters by which one histogram exceeds the other, a lower bound on edit distance."""
    return _popcount(f"{prefix}{name} & ~other_{name}" for name in histogram_cols)


def _popcount(exprs: Iterable[str]) -> Column:
    """Count the set bits in ``exprs``. Summing as doubles is exact here and avoids per-pair integer overflow checks."""
    return sum_of(bit_count(F.expr(expr)).cast("double") for expr in exprs)


def _popcount_lower_bound(exprs: list[str]) -> Column:
    """Return a close lower bound on the popcount using half as many ``bit_count`` calls.

    Each group of four values is first summed per bit position, saturating at three.
    """
    padded = [f"({expr})" for expr in exprs] + ["0L"] * 3
    counts = []
    for start in range(0, len(exprs), 4):
        a, b, c, d = padded[start : start + 4]
        ones = f"(({a} ^ {b}) ^ ({c} ^ {d})) | (({a} & {b}) & ({c} & {d}))"
        twos = f"(({a} ^ {b}) & ({c} ^ {d})) | ({a} & {b}) | ({c} & {d})"
        counts.append(
            F.expr(
                f"double(bit_count({ones})) + double(shiftleft(bit_count({twos}), 1))"
            )
        )
    return reduce(operator.add, counts)


def _find_pairs_by_length(
    lines: DataFrame,
    prefilter: Callable[[str], Column],
    prefilter_cols: list[str],
    min_similarity: float,
    scratch: TemporaryFolder,
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Find unique pairs of stored lines that pass ``prefilter``, differ in ``family`` and have compatible ``n_chars``.

    Each pair has the longer line's columns, the ``allowed`` edits, and the other line's columns prefixed with
    ``other_``. The prefilter is a cheap predicate on the ``prefilter_cols`` of both lines, and takes the longer line's
    column prefix. Only the output of ``verify`` is materialised and returned.
    """
    n_chars = col("n_chars")
    allowed = _allowed_edits(n_chars, min_similarity)
    tiled = _assign_tiles(lines, scratch)
    tile_stats = tiled.groupBy("tile").agg(
        F.min(n_chars).alias("shortest"),
        F.max(n_chars).alias("longest"),
        F.min(n_chars - allowed).alias("reach"),
        F.sum(n_chars + _BYTES_BESIDE_TEXT).alias("n_bytes"),
    )
    results = []
    for tile_pairs in _batch_tile_pairs(sorted(tile_stats.collect())):
        longer, others = (
            _partition_by_tile(tiled, [tile_pair[side] for tile_pair in tile_pairs])
            for side in range(2)
        )
        results.append(
            store(
                verify(
                    _prefilter_pairs(
                        longer.withColumn("allowed", allowed),
                        others,
                        prefilter,
                        prefilter_cols,
                    )
                ),
                scratch,
            )
        )
    return reduce(DataFrame.union, results)


def _assign_tiles(lines: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    """Assign each line a ``tile``. Tiles are ordered by line length, and a frequent length spans several tiles."""
    total_size = F.sum(greatest("n_chars", lit(_TILE_CHARS // TILE_ROWS)))
    offset = F.sum("room").over(Window.orderBy("n_chars")) - col("room")
    lengths = store(
        lines.groupBy("n_chars")
        .agg(total_size.alias("room"))
        .withColumn("start", offset),
        scratch,
    )
    tile = F.expr(f"int((start + pmod(xxhash64(place), room)) div {_TILE_CHARS})")
    return join_stored(lines, lengths, ["n_chars"]).select(
        *lines.columns, tile.alias("tile")
    )


def _batch_tile_pairs(tiles: list[Row]) -> Iterator[list[tuple[Row, Row]]]:
    """Pair each tile with those that may contain its lines' shorter matches, and yield size-limited batches."""
    max_bytes = max(MIN_PASS_BYTES, _PASS_SHARE * sum(tile.n_bytes for tile in tiles))
    batch, n_bytes = [], 0
    for longer, other in product(tiles, tiles):
        if longer.reach <= other.longest and other.shortest <= longer.longest:
            if batch and n_bytes + longer.n_bytes + other.n_bytes > max_bytes:
                yield batch
                batch, n_bytes = [], 0
            batch.append((longer, other))
            n_bytes += longer.n_bytes + other.n_bytes
    yield batch


def _partition_by_tile(tiled: DataFrame, tiles: list[Row]) -> DataFrame:
    """Create one partition per entry in ``tiles``, which may repeat. The ``meeting`` column holds the partition id."""
    partitions_by_tile = {}
    for partition_id, tile in enumerate(tiles):
        partitions_by_tile.setdefault(tile.tile, []).append(partition_id)
    partition_ids = from_json(
        lit(json.dumps(partitions_by_tile)), "map<string, array<int>>"
    )[col("tile").cast("string")]
    lengths = [length for tile in tiles for length in (tile.shortest, tile.longest)]
    df = tiled.filter(
        col("n_chars").between(min(lengths, default=0), max(lengths, default=0))
    )
    return (
        df.withColumn("meeting", explode(partition_ids))
        .drop("tile")
        .repartitionById(len(tiles) or 1, "meeting")
    )


def _prefilter_pairs(
    longer: DataFrame,
    others: DataFrame,
    prefilter: Callable[[str], Column],
    prefilter_cols: list[str],
) -> DataFrame:
    """Generate candidate pairs within each ``meeting`` partition without another shuffle."""
    n_chars = col("n_chars")
    other_chars = col("other_n_chars")
    min_length = n_chars - col("allowed")
    columns = others.drop("meeting").columns

    def extract_prefilter_fields(member: Column, index: Column) -> Column:
        names = [f"other_{name}" for name in prefilter_cols if name in columns]
        return struct(
            index.alias("at"), *[zeroifnull(member[name]).alias(name) for name in names]
        )

    # Collect the other lines into one array per length. Scanning an array is much faster than a row-by-row join.
    members = collect_list(struct(*_alias_as_other(columns))).alias("members")
    others = others.groupBy("meeting", n_chars.alias("length")).agg(members)
    # Separate the prefilter fields from the text so that those of a whole tile fit in the CPU cache.
    others = others.withColumn("marks", transform("members", extract_prefilter_fields))

    # Reading an array element costs more than comparing it, so compare each one with a pack of longer lines at once.
    prefixes = [
        f"line_{i}_" for i in range(max(1, _PACK_NUMBERS // len(prefilter_cols)))
    ]
    pack_no = ceil(
        row_number().over(Window.partitionBy("meeting").orderBy(n_chars))
        / len(prefixes)
    )
    packs = longer.withColumn("pack_no", pack_no).groupBy("meeting", "pack_no")
    packs = packs.agg(
        collect_list(struct(*columns, "allowed")).alias("pack"),
        F.min(min_length).alias("reach"),
        F.max(n_chars).alias("longest"),
    )
    flattened_cols = [
        zeroifnull(get("pack", i)[name]).alias(prefix + name)
        for i, prefix in enumerate(prefixes)
        for name in prefilter_cols
    ]
    pairs = packs.select("*", *flattened_cols).join(
        others.hint("shuffle_hash"), "meeting"
    )
    pairs = pairs.filter(col("length").between(col("reach"), col("longest")))
    pairs = pairs.select("*", inline("marks")).filter(
        reduce(operator.or_, map(prefilter, prefixes))
    )
    pairs = pairs.select(
        "pack", evaluate_once(get("members", "at")).alias("other")
    ).select(inline("pack"), "other.*")
    cluster = col("family")
    other_cluster = col("other_family")
    in_order = (other_chars < n_chars) & (other_cluster != cluster) | (
        other_chars == n_chars
    ) & (other_cluster < cluster)
    return pairs.filter(prefilter("") & (other_chars >= min_length) & in_order)


def _estimate_task_count(stored_df: DataFrame) -> int:
    """Estimate the task count from the row count. Spark sizes tasks by bytes, which understates the comparison cost."""
    return max(
        stored_df.sparkSession.sparkContext.defaultParallelism,
        stored_df.count() // TILE_ROWS,
    )


def _alias_as_other(columns: list[str]) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in columns]


def _explode_pair_positions(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("place"))


def _filter_similar_pairs(
    pairs: DataFrame, line_texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Look up the lines at positions ``a`` and ``b`` and return the pairs that meet ``min_similarity``."""
    for side in "ab":
        lines = line_texts.toDF(side, f"line_{side}")
        pairs = join_stored(
            pairs, lines, [side], payload_bytes=octet_length(f"line_{side}")
        )
    return _filter_similar_texts(pairs, min_similarity)


def _filter_similar_texts(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``a`` and ``b`` for the pairs whose ``line_a`` and ``line_b`` meet ``min_similarity``."""
    max_edits = _allowed_edits(
        greatest(F.length("line_a"), F.length("line_b")), min_similarity
    )
    # For very long lines, the small edit thresholds below are faster than searching for every chunk.
    is_long = max_edits > _QUICK_EDIT_LIMITS[-1]
    pairs = pairs.filter(
        is_long
        | (_count_missing_chunks(col("line_a"), col("line_b"), max_edits) <= max_edits)
    )
    words = [split(f"line_{side}", " ").alias(f"words_{side}") for side in "ab"]
    pairs = _trim_common_affixes(
        pairs.select("a", "b", max_edits.alias("allowed"), *words)
    )
    allowed = col("allowed")
    words_a = col("words_a")
    words_b = col("words_b")

    # Keep each word's trailing space so that inserting or deleting a word also counts its space.
    trimmed = [array_join(array_append(words, ""), " ") for words in (words_a, words_b)]
    fast_checks = [_edit_distance_upper_bound(words_a, words_b) <= allowed]
    fast_checks += [
        _edit_distance_upper_bound(reverse(words_a), reverse(words_b)) <= allowed
    ]
    return pairs.filter(
        reduce(
            operator.or_, [*fast_checks, _is_within_edit_distance(*trimmed, allowed)]
        )
    ).select("a", "b")


def _allowed_edits(max_length: Column, min_similarity: float) -> Column:
    return floor(max_length * (1 - lit(min_similarity).cast("decimal(7,6)"))).cast(
        "int"
    )


def _count_missing_chunks(left: Column, right: Column, allowed: Column) -> Column:
    """Count the chunks of ``left`` not found in ``right`` at any offset reachable with ``allowed`` edits.

    An edit changes at most one chunk, so a count above ``allowed`` means the edit distance also exceeds it.
    """
    # Both the edits that shift a chunk and those that make up the remaining length difference count towards the limit.
    shift = shiftright(F.length(right) - F.length(left) - allowed, 1).alias("shift")
    span = (_STRETCH_CHARS + allowed + 1).alias("span")
    starts = sequence(lit(1), F.length(left) + 1, lit(_STRETCH_CHARS))

    def build_segment(start: Column, search_range: Column) -> Column:
        chunks = regexp_extract_all(
            substring(left, start, _STRETCH_CHARS), lit("." * _PIECE_CHARS), 0
        )
        search_text = substring(
            right, greatest(start + search_range["shift"], lit(1)), search_range["span"]
        )
        return struct(chunks.alias("pieces"), search_text.alias("nearby"))

    def add_missing(total: Column, segment: Column) -> Column:
        return total + size(
            F.filter(
                segment["pieces"], lambda chunk: ~segment["nearby"].contains(chunk)
            )
        )

    search_ranges = array_repeat(struct(shift, span), size(starts))
    return aggregate(
        zip_with(starts, search_ranges, build_segment), lit(0), add_missing
    )


def _is_within_edit_distance(left: Column, right: Column, allowed: Column) -> Column:
    def is_within(threshold: Column) -> Column:
        return call_function("levenshtein", left, right, threshold) >= 0

    fast_checks = [
        (allowed > 2 * limit) & is_within(lit(limit)) for limit in _QUICK_EDIT_LIMITS
    ]
    return reduce(operator.or_, [*fast_checks, is_within(allowed)])


def _trim_common_affixes(pairs: DataFrame) -> DataFrame:
    """Remove the common prefix and suffix of ``words_a`` and ``words_b``, which preserves their edit distance."""
    word_cols = ["words_a", "words_b"]
    is_equal = zip_with(*word_cols, lambda a, b: a.eqNullSafe(b))
    first_mismatch = array_position(array_append(is_equal, False), False).cast("int")
    reversed_tails = struct(
        *[
            reverse(F.slice(name, col("start"), size(name))).alias(name)
            for name in word_cols
        ]
    )
    for _ in ("front", "back"):
        pairs = pairs.withColumn("start", evaluate_once(first_mismatch)).withColumn(
            "turned", evaluate_once(reversed_tails)
        )
        pairs = pairs.withColumns(
            {name: col("turned")[name] for name in word_cols}
        ).drop("start", "turned")
    return pairs


def _edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """Return a cheap upper bound on edit distance: the cost of replacing every word that differs at the same index."""
    costs = zip_with(
        left,
        right,
        lambda a, b: when(a == b, 0).otherwise(greatest(F.length(a), F.length(b)) + 1),
    )
    return aggregate(costs, lit(0), lambda total, cost: total + cost)
