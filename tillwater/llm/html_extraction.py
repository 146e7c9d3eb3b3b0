"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the long token runs
shared by distinct pages. Blocks covered by those runs are removed as site template; unique runs are
kept. Classifying each repeat in isolation would fail in three cases:

- Articles quote and copy each other. A repeat counts as template only if its layout slot rarely
  holds unique text, or if it appears on nearly every page of the host.
- Ads rotate, and some appear only once. A slot outside the main text with a much higher repeat
  ratio than that text is treated entirely as template.
- A host may have a single page. Elements that the markup identifies as boilerplate are always
  excluded.

A host too large for one task is sharded, with one suffix array per shard. Counts are summed across
shards before any block is classified, so the output matches that of a single array. The pages are
shuffled once and every pass reuses that shuffle; only fingerprints, counts and totals are exchanged
between passes.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwater.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
    find_run_offsets,
)
from tillwater.llm.batches import (
    map_text_column,
    to_numpy_arrays,
    to_record_batch,
    column,
    alias_by_position,
    get_passthrough_columns,
)
from tillwater.llm.fingerprints import Fingerprinter, find_shared_fingerprints
from tillwater.llm.html_blocks import IN_ARTICLE, IN_CONTENT, page_blocks
from tillwater.llm.suffix_array import (
    PageRuns,
    count_pages_sharing_runs,
    hash_token_runs,
)
from tillwater.llm.urls import url_host
from tillwater.operators.joins import Lookup, join_lookup
from tillwater.sources.workspace import checkpoint

# Minimum fraction of a slot's tokens that are repeated, or of a host's pages that contain a block.
_TEMPLATE_SHARE = 0.8
# Ads and teasers rotate, so most appear only once on a small host. Detect them by slot instead:
# its repeat ratio must reach both this minimum and this multiple of the main text's ratio.
_ROTATING_SHARE, _ROTATING_EXCESS = 0.15, 2.0
# Minimum number of pages needed to override markup that marks a block as part of the article.
_MIN_PAGES_TO_OVERRIDE = 5
# Repeat levels: most of a block is on two pages, on enough to override markup, or on nearly all.
_REPEATED, _OVERRULING, _EVERYWHERE = 1, 2, 3
# Fingerprint space per byte of a host's HTML. In plain prose, 1 run in 50 is a false positive.
_FINGERPRINTS_PER_BYTE = 8
# Hash of the empty run. Every page contains it, so its count is the number of pages.
_EMPTY_RUN = 0
# Rows sampled per shard's worth of data to detect heavily duplicated pages.
_PROBES_PER_SHARD = 4
_SHARD_KEYS = ["host", "shard"]


class _HostBlocks:
    """Columnar view of the blocks of a host's distinct pages. Each page has at least one block."""

    def __init__(self, pages: list[list]):
        self.offsets = sizes_to_offsets([len(blocks) for blocks in pages])
        self.page = offsets_to_row_indices(self.offsets)
        text, slot, *flags = zip(*(block for blocks in pages for block in blocks))
        self.text = pa.array(text, pa.large_string())
        self.sizes = pc.count_substring(self.text, " ").to_numpy() + 3
        self.slot_ids, self.slot = np.unique(slot, return_inverse=True)
        self.zone, self.is_title, self.is_links = map(np.array, flags)

    def per_page(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by page and return the page's result for each block."""
        return reduce_rows(ufunc, values, self.offsets)[self.page]

    def around(self, mask: np.ndarray) -> np.ndarray:
        """Flag blocks before the first or after the last selected block, on pages that have one."""
        indices = np.arange(len(mask))
        first = self.per_page(np.minimum, np.where(mask, indices, len(indices)))
        last = self.per_page(np.maximum, np.where(mask, indices, -1))
        return (first <= last) & ((indices < first) | (indices > last))

    def token_stream(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the tokens, page offsets and vocabulary. Two slot markers enclose each block."""
        split = pc.split_pattern(self.text, " ")
        words = split.flatten().dictionary_encode()
        offsets = split.offsets.to_numpy()
        boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        slot_markers = np.repeat(len(words.dictionary) + self.slot, 2)
        tokens = np.insert(words.indices.to_numpy(), boundaries, slot_markers)
        return tokens, sizes_to_offsets(self.sizes)[self.offsets], words.dictionary

    def hashed_stream(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens, page offsets and per-token hashes, which are stable across shards."""
        tokens, page_offsets, words = self.token_stream()
        # Words never contain a space, so the leading space keeps slot markers distinct from them.
        vocabulary = (
            words.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        )
        vocabulary += [b" %d" % slot for slot in self.slot_ids]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        return tokens, page_offsets, hashes[tokens]

    def hashed_runs(
        self, min_repeat: int, is_counted: np.ndarray
    ) -> tuple[PageRuns, np.ndarray, np.ndarray]:
        """Return the token runs, the subset that other pages could share, and its hashes."""
        tokens, page_offsets, token_hashes = self.hashed_stream()
        runs = PageRuns(tokens, page_offsets, min_repeat, is_counted)
        return runs, *runs.hashes(token_hashes)

    def repeats(
        self, page_counts: np.ndarray, n_pages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's repeat level on a host of ``n_pages`` and its unique token count."""
        offsets = sizes_to_offsets(self.sizes)
        thresholds = (
            2,
            _MIN_PAGES_TO_OVERRIDE,
            max(_MIN_PAGES_TO_OVERRIDE, _TEMPLATE_SHARE * n_pages),
        )
        repeat_level = sum(
            2 * reduce_rows(np.add, page_counts >= n, offsets) > self.sizes
            for n in thresholds
        )
        return repeat_level, reduce_rows(np.add, page_counts == 1, offsets)


def _is_template(
    blocks: _HostBlocks,
    repeat_level: np.ndarray,
    slot_share: np.ndarray,
    in_main_slot: np.ndarray,
    main_share: np.ndarray | float,
) -> np.ndarray:
    """Flag blocks whose repeated text belongs to the site template rather than to an article.

    The shares are the host-wide repeat ratios of each block's slot and of the main slot.
    """
    in_template_slot = (slot_share >= _TEMPLATE_SHARE) & ~in_main_slot
    in_layout = (repeat_level >= _REPEATED) & in_template_slot
    is_rotating = slot_share >= np.maximum(
        _ROTATING_SHARE, _ROTATING_EXCESS * main_share
    )
    in_layout |= (is_rotating | in_template_slot) & blocks.around(
        in_main_slot | blocks.is_title
    )

    is_certain = in_layout & (blocks.zone != IN_ARTICLE)
    is_frequent = (repeat_level >= _EVERYWHERE) | in_layout & (
        repeat_level >= _OVERRULING
    )
    is_ambiguous = is_frequent & ~is_certain & ~blocks.is_title
    n_ambiguous, n_remaining = (
        blocks.per_page(np.add, blocks.sizes * mask)
        for mask in (is_ambiguous, ~is_certain)
    )
    return is_certain | is_ambiguous & (2 * n_ambiguous < n_remaining)


def _detect_host_template(blocks: _HostBlocks, min_repeat: int) -> np.ndarray:
    """Flag the template blocks of a host, given all of its pages."""
    tokens, page_offsets, _ = blocks.token_stream()
    page_counts = count_pages_sharing_runs(tokens, page_offsets, min_repeat)
    sizes = blocks.sizes
    repeat_level, n_unique = blocks.repeats(page_counts, len(page_offsets) - 1)
    n_repeated = np.bincount(blocks.slot, sizes * (repeat_level >= _REPEATED))
    share = n_repeated / np.bincount(blocks.slot, sizes)
    # If all pages are versions of one text, the main slot is the one with the most tokens.
    main_slot = np.bincount(
        blocks.slot, sizes if share.min() >= _TEMPLATE_SHARE else n_unique
    ).argmax()
    return _is_template(
        blocks,
        repeat_level,
        share[blocks.slot],
        blocks.slot == main_slot,
        share[main_slot],
    )


def _strip_template(blocks: _HostBlocks, template_mask: np.ndarray) -> list[str]:
    """Remove the template blocks and return the main text of each page."""
    keep_mask = (~blocks.is_links | (blocks.zone == IN_ARTICLE)) & ~template_mask

    # Keep the innermost zone with text. A zone marked only by a class name must hold most of it.
    lengths = pc.binary_length(blocks.text).to_numpy() * keep_mask
    best_zone = blocks.per_page(np.maximum, blocks.zone * keep_mask)
    in_best_zone = blocks.zone == best_zone
    has_most_text = 2 * blocks.per_page(
        np.add, lengths * in_best_zone
    ) >= blocks.per_page(np.add, lengths)
    has_title = blocks.per_page(np.maximum, blocks.is_title & in_best_zone & keep_mask)
    is_fallback_title = blocks.is_title & ~has_title & (best_zone < IN_ARTICLE)
    keep_mask &= (
        in_best_zone | is_fallback_title | (best_zone == IN_CONTENT) & ~has_most_text
    )

    block_texts = pa.LargeListArray.from_arrays(
        sizes_to_offsets(keep_mask)[blocks.offsets], blocks.text.filter(keep_mask)
    )
    return list(map(" ".join, block_texts.to_pylist()))


def _extract_page_texts(
    pages: list[list], detect_template: Callable[[_HostBlocks], np.ndarray]
) -> list[str]:
    non_empty_pages = [blocks for blocks in pages if blocks]
    if not non_empty_pages:
        return [""] * len(pages)
    blocks = _HostBlocks(non_empty_pages)
    texts = iter(_strip_template(blocks, detect_template(blocks)))
    return [next(texts) if blocks else "" for blocks in pages]


def extract_texts_from_blocks(pages: list[list], min_repeat: int | None) -> list[str]:
    """Return the main text of distinct pages, each given as a list of blocks.

    Repeat detection is skipped if ``min_repeat`` is None.
    """
    if min_repeat:
        return _extract_page_texts(
            pages, lambda blocks: _detect_host_template(blocks, min_repeat)
        )
    return _extract_page_texts(pages, lambda blocks: np.zeros_like(blocks.is_title))


def _parse_pages(df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with each page's parsed and compressed ``blocks``."""

    def parse_batch(html_batch: pa.Array) -> list:
        compress = zstandard.ZstdCompressor(1).compress
        parsed = map(page_blocks, html_batch.to_pylist())
        return [
            [
                compress(json.dumps(blocks, ensure_ascii=False).encode())
                for blocks in parsed
            ]
        ]

    return map_text_column(
        df, "html", df.drop("html").columns, parse_batch, "blocks binary"
    )


def _decompress_pages(pages: pa.Array | pa.ChunkedArray) -> list[list]:
    return [json.loads(zstandard.decompress(page)) for page in pages.to_pylist()]


def _flatten_columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _lists(offsets: np.ndarray, *arrays: np.ndarray) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(offsets, values) for values in arrays]


def _sum_over_keys(keys: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Sum each array by key and return the group total for every element."""
    group_ids = pd.factorize(keys)[0]
    return [
        np.bincount(group_ids, values).astype(np.int64)[group_ids] for values in arrays
    ]


def _estimate_shard_load(
    n_pages: Column, n_bytes: Column, shard_pages: int, shard_bytes: int
) -> Column:
    """Return the fractional number of shards needed for the given page and byte counts."""
    return F.greatest(n_pages / shard_pages, n_bytes / shard_bytes)


def _find_skewed_pages(df: DataFrame, shard_pages: int, shard_bytes: int) -> DataFrame:
    """Find pages whose duplicates would overflow a shard, and the ``n_salts`` shards each needs.

    This is estimated from a small sample. It only affects partitioning, not the extracted text.
    """
    load = _estimate_shard_load(
        F.lit(1), F.octet_length("html"), shard_pages, shard_bytes
    )
    keys = ["host", "n_shards", "host_bytes"]
    loads_df = df.select(*keys, "html", load.alias("load"))
    sample_df = _parse_pages(
        loads_df.where(F.rand(0) < F.col("load") * _PROBES_PER_SHARD)
    )
    n_salts = F.ceil(F.sum(F.greatest("load", F.lit(1 / _PROBES_PER_SHARD)))).alias(
        "n_salts"
    )
    page_stats_df = sample_df.groupBy(*keys, "blocks").agg(
        n_salts, F.count("*").alias("n_probes")
    )
    return checkpoint(page_stats_df.where("n_salts > 1 AND n_probes > 1"))


def _assign_shards(
    df: DataFrame, passthrough_cols: list[str], shard_pages: int, shard_bytes: int
) -> DataFrame:
    """Parse the pages and assign a ``shard`` by content hash, so duplicates are counted once.

    Rows of a heavily duplicated page are salted across several shards instead, with ``is_counted``
    false. One extra placeholder row (``is_stand_in``) is counted for them and produces no text.
    """
    skewed_df = _find_skewed_pages(df, shard_pages, shard_bytes)
    page_hash = F.sha2("blocks", 256).alias("page")
    # Row IDs give identical rows different salts; sorting keeps them deterministic on task retry.
    sort_key = F.xxhash64("blocks", F.struct("host", *passthrough_cols).cast("string"))
    salt = F.xxhash64(F.monotonically_increasing_id()).alias("salt")
    parsed_df = (
        _parse_pages(df).sortWithinPartitions(sort_key).select("*", page_hash, salt)
    )
    salted_df = join_lookup(
        parsed_df,
        skewed_df.select("host", page_hash, "n_salts"),
        ["host", "page"],
        "left",
    )
    pages_df = salted_df.withColumns(
        {"is_counted": F.isnull("n_salts"), "is_stand_in": F.lit(False)}
    )
    placeholders_df = skewed_df.withColumns(
        {"is_counted": F.lit(True), "is_stand_in": F.lit(True)}
    )
    base_shard = F.pmod(F.xxhash64("blocks"), "n_shards")
    salt_offset = F.zeroifnull(F.pmod("salt", "n_salts"))
    shard = F.pmod(base_shard + salt_offset, "n_shards").alias("shard")
    return pages_df.unionByName(placeholders_df, allowMissingColumns=True).select(
        "host",
        shard,
        "n_shards",
        "host_bytes",
        "is_counted",
        "is_stand_in",
        "blocks",
        *passthrough_cols,
    )


def _deduplicate_pages(shard: pa.Table) -> tuple[list[list], np.ndarray]:
    """Return a shard's distinct pages in deterministic order, and the page index of each row."""
    compressed = shard["blocks"].unique().sort()
    return (
        _decompress_pages(compressed),
        pc.index_in(shard["blocks"], compressed).to_numpy(),
    )


def _map_shards(
    shards_df: DataFrame,
    side_input_df: DataFrame | None,
    func: Callable[..., list],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard and prepend the shard keys to the columns it returns.

    ``func`` receives the shard's rows, its blocks, a mask of the pages counted in it, and any
    cogrouped rows of ``side_input_df``. Shards with no host or no blocks are skipped.
    """
    output_schema = StructType.fromDDL(f"host string, shard long, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_shard(shard: pa.Table, side_input: pa.Table | None) -> pa.Table:
        pages, page_indices = _deduplicate_pages(shard)
        non_empty_indices = [index for index, blocks in enumerate(pages) if blocks]
        if not non_empty_indices or not shard["host"][0].as_py():
            return arrow_schema.empty_table()
        is_counted = np.isin(
            non_empty_indices, page_indices[shard["is_counted"].to_numpy()]
        )
        columns = func(
            shard,
            _HostBlocks([pages[index] for index in non_empty_indices]),
            is_counted,
            side_input,
        )
        keys = [pa.repeat(shard[name][0], len(columns[0])) for name in _SHARD_KEYS]
        return pa.Table.from_batches([to_record_batch([*keys, *columns], arrow_schema)])

    if side_input_df is None:
        return shards_df.groupBy(_SHARD_KEYS).applyInArrow(
            lambda shard: process_shard(shard, None), output_schema
        )
    return (
        shards_df.groupBy(_SHARD_KEYS)
        .cogroup(side_input_df.groupBy(_SHARD_KEYS))
        .applyInArrow(process_shard, output_schema)
    )


def _count_shared_runs(
    shards_df: DataFrame, min_repeat: int, shard_bytes: int
) -> DataFrame:
    """Return the ``hashes`` and host-wide ``counts`` of the runs each shard shares with others.

    Most runs occur in only one shard, and their hashes would be three times the size of the text.
    Shards therefore compare short fingerprints first, then sum page counts for the matching runs.
    Both steps are partitioned into buckets, one per ``shard_bytes`` of the host's data.
    """

    def build_fingerprinter(shard: pa.Table) -> Fingerprinter:
        n_bytes = shard["host_bytes"][0].as_py()
        n_buckets = -(-n_bytes // shard_bytes)
        return Fingerprinter(
            n_buckets, min(_FINGERPRINTS_PER_BYTE * n_bytes // n_buckets, 1 << 32)
        )

    def fingerprint_runs(shard: pa.Table, blocks: _HostBlocks, *_) -> list:
        _, page_offsets, token_hashes = blocks.hashed_stream()
        return [
            *build_fingerprinter(shard).by_bucket(
                hash_token_runs(token_hashes, page_offsets, min_repeat)
            )
        ]

    def match_fingerprints(bucket: pa.Table) -> pa.Table:
        shared = pa.array(
            find_shared_fingerprints(bucket["places"].to_pylist()),
            bucket["places"].type,
        )
        return bucket.drop_columns("places").append_column("places", shared).drop_null()

    def count_matched_runs(
        shard: pa.Table, blocks: _HostBlocks, is_counted: np.ndarray, matches: pa.Table
    ) -> list:
        runs, run_indices, hashes = blocks.hashed_runs(min_repeat, is_counted)
        shared = [matches[name].to_pylist() for name in ("bucket", "places")]
        matched = build_fingerprinter(shard).matches(hashes, *shared)
        hashes = np.append(hashes[matched], _EMPTY_RUN)
        counts = np.append(runs.n_pages[run_indices[matched]], is_counted.sum())
        bucket = hashes % build_fingerprinter(shard).n_buckets
        order = np.argsort(bucket)
        offsets = find_run_offsets(bucket[order])
        return [
            bucket[order[offsets[:-1]]],
            *_lists(offsets, hashes[order], counts[order]),
        ]

    def sum_run_counts(bucket: pa.Table) -> pa.Table:
        hashes, counts = _flatten_columns(bucket, "hashes", "counts")
        (totals,) = _sum_over_keys(hashes, counts)
        in_other_shards = totals > counts
        offsets = sizes_to_offsets(pc.list_value_length(bucket["hashes"]).to_numpy())
        list_columns = _lists(
            sizes_to_offsets(in_other_shards)[offsets],
            hashes[in_other_shards],
            totals[in_other_shards],
        )
        names = ["host", "shard", "hashes", "counts"]
        run_totals = pa.table([bucket["host"], bucket["shard"], *list_columns], names)
        return run_totals.filter(reduce_rows(np.maximum, in_other_shards, offsets))

    fingerprints_df = _map_shards(
        shards_df, None, fingerprint_runs, "bucket long, places binary"
    )
    matches_df = fingerprints_df.groupBy("host", "bucket").applyInArrow(
        match_fingerprints, fingerprints_df.schema
    )
    counts_schema = "hashes array<long>, counts array<long>"
    counts_df = _map_shards(
        shards_df, matches_df, count_matched_runs, f"bucket long, {counts_schema}"
    )
    return counts_df.groupBy("host", "bucket").applyInArrow(
        sum_run_counts, f"host string, shard long, {counts_schema}"
    )


def _compute_slot_repeats(
    shards_df: DataFrame, run_totals_df: DataFrame, min_repeat: int
) -> DataFrame:
    """Return compressed repeat levels (``spreads``) and host-wide totals per shard and slot."""

    def compute_slot_stats(
        shard: pa.Table,
        blocks: _HostBlocks,
        is_counted: np.ndarray,
        run_totals: pa.Table,
    ) -> list:
        runs, run_indices, hashes = blocks.hashed_runs(min_repeat, is_counted)
        shared_hashes, totals = _flatten_columns(run_totals, "hashes", "counts")
        match_indices = (
            pc.index_in(hashes, pa.array(shared_hashes)).fill_null(-1).to_numpy()
        )
        runs.n_pages[run_indices[match_indices >= 0]] = totals[
            match_indices[match_indices >= 0]
        ]
        n_pages = totals[shared_hashes == _EMPTY_RUN].max(initial=is_counted.sum())
        repeat_level, n_unique = blocks.repeats(runs.sharing(), n_pages)

        order = np.argsort(blocks.slot, kind="stable")
        offsets = find_run_offsets(blocks.slot[order])
        compress = zstandard.ZstdCompressor(1).compress
        compressed_levels = list(
            map(compress, np.split(repeat_level[order].astype(np.uint8), offsets[1:-1]))
        )
        sums = [
            reduce_rows(np.add, (n_tokens * is_counted[blocks.page])[order], offsets)
            for n_tokens in (
                blocks.sizes,
                blocks.sizes * (repeat_level >= _REPEATED),
                n_unique,
            )
        ]
        return [
            pa.repeat(shard["n_shards"][0], len(compressed_levels)),
            blocks.slot_ids,
            compressed_levels,
            *sums,
        ]

    def sum_slot_stats(bucket: pa.Table) -> pa.Table:
        totals = _sum_over_keys(
            *to_numpy_arrays(bucket, "slot", "size", "repeated", "own")
        )
        return pa.table([*bucket.columns[: -len(totals)], *totals], bucket.column_names)

    stats_schema = (
        "n_shards long, slot long, spreads binary, size long, repeated long, own long"
    )
    stats_df = _map_shards(shards_df, run_totals_df, compute_slot_stats, stats_schema)
    slots_df = stats_df.select(F.pmod("slot", "n_shards").alias("bucket"), "*")
    return slots_df.groupBy("host", "bucket").applyInArrow(
        sum_slot_stats, slots_df.schema
    )


def _compute_slot_shares(repeats_df: DataFrame) -> DataFrame:
    """Compute the repeat ratio (``share``) of each shard's slots.

    Every shard also gets a row for the host's main slot, identified by null ``spreads``.
    """
    slots_df = repeats_df.withColumn("share", F.col("repeated") / F.col("size"))
    largest_slot, most_unique_slot = (
        F.max_by(F.struct("slot", "share"), F.struct(metric, -F.col("slot")))
        for metric in ("size", "own")
    )
    main_slot = F.when(F.min("share") >= _TEMPLATE_SHARE, largest_slot).otherwise(
        most_unique_slot
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard")
    hosts_df = slots_df.groupBy("host", "n_shards").agg(main_slot.alias("main"))
    return slots_df.select(*_SHARD_KEYS, "slot", "share", "spreads").unionByName(
        hosts_df.select("host", all_shards, "main.*"), allowMissingColumns=True
    )


def _append_text_column(
    table: pa.Table, texts: pa.Array, arrow_schema: pa.Schema
) -> pa.Table:
    return (
        table.select(arrow_schema.names[:-1])
        .append_column("text", texts)
        .cast(arrow_schema)
    )


def _extract_small_host_texts(
    parsed_df: DataFrame, schema: StructType, min_repeat: int
) -> DataFrame:
    """Extract the main text for hosts that each fit in a single task."""
    arrow_schema = to_arrow_schema(schema)

    def extract_host_texts(host_table: pa.Table) -> pa.Table:
        encoded = host_table["blocks"].combine_chunks().dictionary_encode()
        distinct_pages = _decompress_pages(encoded.dictionary)
        texts = extract_texts_from_blocks(
            distinct_pages, min_repeat if host_table["host"][0].as_py() else None
        )
        return _append_text_column(
            host_table, pa.array(texts).take(encoded.indices), arrow_schema
        )

    return parsed_df.groupBy("host").applyInArrow(extract_host_texts, schema)


def _extract_large_host_texts(
    df: DataFrame,
    schema: StructType,
    min_repeat: int,
    shard_pages: int,
    shard_bytes: int,
) -> DataFrame:
    """Extract the main text for hosts of any size by sharding. Matches the single-task output."""
    passthrough_cols = schema.names[:-1]
    arrow_schema = to_arrow_schema(schema)

    def detect_shard_template(blocks: _HostBlocks, shares: pa.Table) -> np.ndarray:
        (main_slot,) = shares.filter(shares["spreads"].is_null()).to_pylist()
        slots = shares.drop_null().sort_by("slot")
        levels_by_slot = b"".join(
            map(zstandard.decompress, slots["spreads"].to_pylist())
        )
        repeat_level = np.empty(len(blocks.slot), np.uint8)
        repeat_level[np.argsort(blocks.slot, kind="stable")] = np.frombuffer(
            levels_by_slot, np.uint8
        )
        share = slots["share"].to_numpy()
        is_main = blocks.slot_ids == main_slot["slot"]
        return _is_template(
            blocks,
            repeat_level,
            share[blocks.slot],
            is_main[blocks.slot],
            main_slot["share"],
        )

    def extract_shard_texts(shard: pa.Table, shares: pa.Table) -> pa.Table:
        pages, page_indices = _deduplicate_pages(shard)
        if len(shares):
            texts = _extract_page_texts(
                pages, lambda blocks: detect_shard_template(blocks, shares)
            )
        else:
            texts = extract_texts_from_blocks(pages, None)
        is_input_row = ~shard["is_stand_in"].to_numpy()
        return _append_text_column(
            shard.filter(is_input_row),
            pa.array(texts, "string").take(page_indices[is_input_row]),
            arrow_schema,
        )

    # All passes are in one query plan and read every shard column, so they reuse a single shuffle.
    shards_df = _assign_shards(df, passthrough_cols, shard_pages, shard_bytes)
    repeats_df = _compute_slot_repeats(
        shards_df, _count_shared_runs(shards_df, min_repeat, shard_bytes), min_repeat
    )
    cogrouped = shards_df.groupBy(_SHARD_KEYS).cogroup(
        _compute_slot_shares(repeats_df).groupBy(_SHARD_KEYS)
    )
    return cogrouped.applyInArrow(extract_shard_texts, schema)


def extract_main_text(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
    min_repeat: int = 6,
    shard_pages: int = 500,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the ``keep`` columns and ``text``, the article's blocks space-joined in page order.

    A repeat must span at least ``min_repeat`` tokens, counting words and each block's two boundary
    markers. Duplicate pages are counted once. Each suffix array is limited to about ``shard_pages``
    pages or ``shard_bytes`` bytes. Neither limit affects the output: repeats are counted across all
    of a host's shards using 64-bit hashes.

    Null or empty HTML yields an empty string, and malformed HTML is parsed on a best-effort basis.
    A page whose URL is null or has no host is extracted using its markup alone.
    """
    keep = get_passthrough_columns(keep, ["text"])
    df = pages.select(
        F.coalesce(url_host(column(url)), F.lit("")).alias("host"),
        column(html).alias("html"),
        *alias_by_position([column(name) for name in keep]),
    )
    passthrough_cols = df.columns[2:]
    schema = StructType(df.select(passthrough_cols).schema.fields).add("text", "string")
    n_bytes = F.sum(F.octet_length("html"))
    n_shards = F.ceil(
        _estimate_shard_load(F.count("*"), n_bytes, shard_pages, shard_bytes)
    )
    host_sizes_df = df.groupBy("host").agg(
        n_shards.alias("n_shards"), n_bytes.alias("host_bytes")
    )
    large_hosts = Lookup(host_sizes_df.where("n_shards > 1"), ["host"])

    texts_df = _extract_small_host_texts(
        _parse_pages(large_hosts.join_to(df, "left_anti")), schema, min_repeat
    )
    if not large_hosts.rows.isEmpty():
        large_host_pages_df = large_hosts.join_to(df)
        texts_df = texts_df.union(
            _extract_large_host_texts(
                large_host_pages_df, schema, min_repeat, shard_pages, shard_bytes
            )
        )
    return texts_df.toDF(*keep, "text")
