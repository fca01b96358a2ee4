"""Changing the number or sizes of shards with minimal data movement.

1. Plan byte transfers as a minimum-cost flow from the current sizes to the new capacities.
2. Split the trailing files of each source shard into row blocks and assign them to the transfers.
3. Rewrite only the files that have a reassigned block, without a shuffle. Leave the rest in place.

Planning holds one row per file and about ``BLOCKS_PER_SHARD`` per source shard, but no documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lag, when, xxhash64

from smeltery.llm.flow import Transfer, plan_transfers
from smeltery.llm.shards import ShardFile, ShardedCorpus
from smeltery.operators.skew import broadcast_if_small
from smeltery.session import create_small_dataframe

BLOCKS_PER_SHARD = 1024


@dataclass(eq=False)
class _Block:
    """A contiguous row range of a file that moves as a unit, and its target ``shard``."""

    file: ShardFile
    first_row: int
    last_row: int
    size: int
    shard: int


def equal_capacities(shards: ShardedCorpus, count: int) -> list[int]:
    """Return the smallest equal capacities that fit the corpus into ``count`` shards."""
    return [-(-shards.sizes().total() // count)] * count


def reshard(
    shards: ShardedCorpus,
    capacities: Sequence[int],
    sites: Mapping[int, Hashable] | None = None,
) -> ShardedCorpus:
    """Commit and return a new version with one shard per entry in ``capacities`` (in bytes).

    Documents are never split, so a shard may exceed its capacity by less than one block (about a
    thousandth of a shard, or one document). Adjacent duplicate texts stay together, up to a quarter
    of a shard. If ``sites`` maps shards to locations, transfers within a site are preferred. Raises
    ``ValueError`` if the total capacity is insufficient. Returns ``shards`` unchanged if no data
    needs to move, for example when the corpus is empty.
    """
    transfers = plan_transfers(shards.sizes(), capacities, sites)
    if not transfers:
        return shards
    avg_shard_bytes = shards.sizes().total() // len(capacities)
    blocks = _split_into_blocks(
        shards, _select_tail_files(shards, transfers), avg_shard_bytes
    )
    _assign_blocks_to_transfers(blocks, transfers, len(capacities))
    _rebalance_blocks(blocks, shards.sizes(), capacities)

    affected = {block.file for block in blocks if block.shard != block.file.shard}
    if not affected:
        return shards
    rows = _redirected(shards, [block for block in blocks if block.file in affected])
    return shards.changed(
        [file for file in shards.files if file not in affected], rows, ["_row"]
    )


def _select_tail_files(
    shards: ShardedCorpus, transfers: Sequence[Transfer]
) -> list[ShardFile]:
    """Select enough trailing files from each shard to cover its outgoing bytes."""
    outgoing_bytes: Counter[int] = Counter()
    for transfer in transfers:
        outgoing_bytes[transfer.source] += transfer.size
    selected = []
    for file in reversed(shards.files):
        if outgoing_bytes[file.shard] > 0:
            selected.append(file)
            outgoing_bytes[file.shard] -= file.size
    return selected[::-1]


def _split_into_blocks(
    shards: ShardedCorpus, files: Sequence[ShardFile], shard_bytes: int
) -> list[_Block]:
    """Split ``files`` into blocks, ordered by file and row."""
    file_window = Window.partitionBy("_file").orderBy("_row")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    rows = shards.scan(files).select(
        "_file", "_row", "size", xxhash64("text").alias("hash")
    )
    rows = rows.withColumns(
        {
            "offset": F.sum("size").over(running_window) - col("size"),
            "repeats": col("hash").eqNullSafe(lag("hash").over(file_window)),
        }
    )
    offset = col("offset")
    run_start = F.max(when(~col("repeats"), offset)).over(running_window)
    effective_offset = when(
        offset - run_start <= shard_bytes // 4, run_start
    ).otherwise(offset)
    block_no = floor(effective_offset / max(shard_bytes // BLOCKS_PER_SHARD, 1))
    blocks = rows.withColumn("block_no", block_no).groupBy("_file", "block_no")
    block_stats = (
        blocks.agg(F.min("_row"), F.max("_row"), F.sum("size"))
        .drop("block_no")
        .collect()
    )

    file_indices = {file.name: index for index, file in enumerate(files)}
    ordered = sorted((file_indices[name], *extent) for name, *extent in block_stats)
    return [
        _Block(files[index], *extent, files[index].shard) for index, *extent in ordered
    ]


def _assign_blocks_to_transfers(
    blocks: Sequence[_Block], transfers: Sequence[Transfer], count: int
) -> None:
    """Assign blocks to transfers first-fit, starting from the end of each shard."""
    remaining_bytes: dict[int, Counter[int]] = defaultdict(Counter)
    for source, target, size in transfers:
        remaining_bytes[source][target] += size
    for block in reversed(blocks):
        bytes_by_target = remaining_bytes[block.file.shard]
        target = next(
            (target for target, size in bytes_by_target.items() if size >= block.size),
            None,
        )
        if target is None and block.shard >= count:
            target = max(bytes_by_target, key=bytes_by_target.get)
        if target is not None:
            bytes_by_target[target] -= block.size
            block.shard = target


def _rebalance_blocks(
    blocks: Sequence[_Block], sizes: Counter[int], capacities: Sequence[int]
) -> None:
    """Move blocks from the fullest shard to the emptiest while that reduces rounding imbalance."""
    sizes, blocks_by_shard = sizes.copy(), defaultdict(list)
    for block in blocks:
        sizes[block.file.shard] -= block.size
        sizes[block.shard] += block.size
        blocks_by_shard[block.shard].append(block)
    excess = np.array(
        [sizes[shard] - capacity for shard, capacity in enumerate(capacities)]
    )
    can_offload = np.ones(len(excess), bool)
    while (surplus := excess * can_offload).max() > 0:
        fullest, emptiest = int(surplus.argmax()), int(excess.argmin())
        gap = int(excess[fullest] - excess[emptiest])
        candidates = [block for block in blocks_by_shard[fullest] if block.size < gap]
        if not candidates:
            can_offload[fullest] = False
            continue
        block = min(candidates, key=lambda block: abs(2 * block.size - gap))
        blocks_by_shard[fullest].remove(block)
        blocks_by_shard[emptiest].append(block)
        block.shard, can_offload[emptiest] = emptiest, True
        excess[[fullest, emptiest]] += [-block.size, block.size]


def _redirected(shards: ShardedCorpus, blocks: Sequence[_Block]) -> DataFrame:
    """Return the rows of ``blocks`` with their target ``shard`` and a ``_piece`` per source file."""
    files = {
        file: piece for piece, file in enumerate(dict.fromkeys(b.file for b in blocks))
    }
    runs = []
    for (file, shard), run in groupby(
        blocks, key=lambda block: (block.file, block.shard)
    ):
        run = list(run)
        runs.append((file.name, run[0].first_row, run[-1].last_row, shard, files[file]))
    schema = "name string, first bigint, last bigint, shard int, _piece int"
    plan = broadcast_if_small(
        create_small_dataframe(shards.spark, runs, schema), len(runs)
    ).alias("plan")
    join_condition = expr(
        "stored._file = plan.name AND stored._row BETWEEN plan.first AND plan.last"
    )
    rows = shards.scan(list(files)).alias("stored").join(plan, join_condition)
    return rows.select("stored.*", "plan.shard", "plan._piece")
