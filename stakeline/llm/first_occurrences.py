"""Find the first occurrence of each hash in a corpus when one row per hash is too expensive.

Documents are hash-partitioned into blocks, and hashes into the same number of shards. Each block
sends each shard one packed row of distinct hashes. This limits skew, since even a hash found in
every document reaches its shard at most once per block. Shards respond only for hashes that occur
in multiple blocks.

With a very large number of shards, the packed rows would be nearly empty. Hashes are then routed
through levels of relays, as in a butterfly network: each hop replaces one digit of the sender ID
with the corresponding digit of the shard ID. A relay merges incoming requests and later routes the
responses back. No block, relay or shard has a fan-in or fan-out above ``MAX_FAN_OUT``.

Each hop is a shuffle that writes the hashes to disk again. Multi-level exchanges therefore run in
waves and persist only the responses, so disk usage does not grow with the number of levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stakeline.llm.batches import arrow_schema
from stakeline.llm.tokens import counts_to_offsets
from stakeline.operators.joins import stack
from stakeline.sources.buckets import bucketed_copy
from stakeline.sources.scratch import eager_shuffle_cleanup, materialize

# Number of hash bits retained in addition to the shard ID.
HASH_BITS = 32

MAX_FAN_OUT = 512

MESSAGE_COLUMNS = "asker long, answerer long, size long, packed binary"


class Occurrences(NamedTuple):
    """Hash occurrences in a block, sorted by row index and position within the row."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def map_anchors(
    docs: DataFrame,
    num_blocks: int,
    extract_occurrences: Callable[[pa.Table], Occurrences],
    func: Callable[[int, np.ndarray], Iterable[tuple]],
    columns: str,
    disk_budget_blocks: int | None = None,
) -> DataFrame:
    """Flat-map ``func`` over the document ID and anchors of each row that has anchors.

    An anchor is any occurrence, other than the first, of a hash shared by multiple documents.
    Anchors are passed as three arrays: their sorted positions, and the document ID and position of
    the first occurrence. Hashes can collide, so anchors are candidates that must be verified.

    The result is materialized eagerly, and only the result remains on disk. Each wave through
    relays uses about as much disk as directly shuffling the hashes of ``disk_budget_blocks``
    blocks, which defaults to ``num_blocks``.
    """
    message_schema = arrow_schema(MESSAGE_COLUMNS)
    output_schema = arrow_schema(columns)
    topology = _ShuffleTopology.spanning(num_blocks)
    num_waves = topology.waves(num_blocks / (disk_budget_blocks or num_blocks))

    def send_requests(blocked_df: DataFrame, wave: int) -> DataFrame:
        def build_requests(table: pa.Table) -> pa.Table:
            block = _BlockIndex(
                table, extract_occurrences, topology.size, wave, num_waves
            )
            return _table(block.requests(topology, 0), message_schema)

        return blocked_df.groupBy("block").applyInArrow(build_requests, MESSAGE_COLUMNS)

    def forward_requests(requests: DataFrame, level: int) -> DataFrame:
        def relay_requests(request_table: pa.Table) -> pa.Table:
            return _table(
                _RelayIndex(request_table).requests(topology, level), message_schema
            )

        return requests.groupBy("answerer").applyInArrow(
            relay_requests, MESSAGE_COLUMNS
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        return _table(_RelayIndex(requests).answers(), message_schema)

    def return_responses(
        requests: DataFrame, responses: DataFrame, level: int
    ) -> DataFrame:
        def relay_responses(
            request_table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            relay = _RelayIndex(request_table)
            relay.learn(response_table, topology, level, np.arange(len(relay.hashes)))
            return _table(relay.answers(), message_schema)

        by_relay = requests.groupBy("answerer").cogroup(responses.groupBy("asker"))
        return by_relay.applyInArrow(relay_responses, MESSAGE_COLUMNS)

    def run_wave(blocked_df: DataFrame, wave: int) -> DataFrame:
        requests = [send_requests(blocked_df, wave)]
        for level in range(1, topology.levels):
            requests.append(forward_requests(requests[-1], level))
        responses = (
            requests.pop()
            .groupBy("answerer")
            .applyInArrow(build_responses, MESSAGE_COLUMNS)
        )
        for level in reversed(range(1, topology.levels)):
            responses = return_responses(requests.pop(), responses, level)
        return responses.withColumn("wave", lit(wave))

    def map_block(table: pa.Table, responses: pa.Table) -> pa.Table:
        block = _BlockIndex(table, extract_occurrences, topology.size)
        hash_waves = _fast_mod(block.hashes, num_waves)
        for wave in range(num_waves):
            wave_responses = responses.filter(pc.equal(responses["wave"], wave))
            block.learn(wave_responses, topology, 0, np.flatnonzero(hash_waves == wave))
        sources = block.sources
        is_shared = block.is_shared
        is_shared[block.numbers[block.doc_ids != sources[block.numbers]]] = True

        is_anchor = is_shared[block.numbers]
        is_anchor[block.firsts[sources == block.doc_ids[block.firsts]]] = False
        indices = np.flatnonzero(is_anchor)
        codes = block.numbers[indices]
        positions = block.positions[indices]
        anchors = np.stack([positions, sources[codes], block.source_positions[codes]])
        starts = np.flatnonzero(np.diff(block.rows[indices], prepend=-1))
        rows = zip(
            block.doc_ids[indices[starts]].tolist(), np.hsplit(anchors, starts[1:])
        )
        return _table([output for row in rows for output in func(*row)], output_schema)

    def map_blocks(blocked_df: DataFrame, responses: DataFrame) -> DataFrame:
        by_block = blocked_df.groupBy("block").cogroup(responses.groupBy("asker"))
        return materialize(by_block.applyInArrow(map_block, columns), "anchored")

    blocked_df = docs.withColumn("block", pmod(xxhash64("doc_id"), lit(topology.size)))
    with eager_shuffle_cleanup(docs.sparkSession):
        if num_waves == 1:
            return map_blocks(blocked_df, run_wave(blocked_df, 0))
        with bucketed_copy(blocked_df, "block") as bucketed_df:
            responses = [
                materialize(run_wave(bucketed_df, wave), "answers")
                for wave in range(num_waves)
            ]
            return map_blocks(bucketed_df, stack(*responses))


class _ShuffleTopology(NamedTuple):
    """Butterfly network whose node IDs have ``levels`` digits in base ``fan_out``."""

    fan_out: int
    levels: int

    @classmethod
    def spanning(cls, num_blocks: int) -> _ShuffleTopology:
        """Return a topology that fits ``num_blocks``, minimizing levels first and then fan-out."""
        levels = next(
            levels for levels in count(1) if MAX_FAN_OUT**levels >= num_blocks
        )
        return cls(
            next(base for base in count(1) if base**levels >= num_blocks), levels
        )

    @property
    def size(self) -> int:
        """The number of nodes (blocks, relays or shards) on each level."""
        return self.fan_out**self.levels

    def waves(self, load_factor: float) -> int:
        """Return the wave count, given the ratio of single-hop shuffle size to the disk budget."""
        return 1 if self.levels == 1 else math.ceil(load_factor * (2 * self.levels - 1))

    def routes(
        self, sender: int, level: int, hashes: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each receiver on the next level to the indices of the hashes routed to it."""
        stride = self.fan_out**level
        node_digits = np.arange(self.size) // stride % self.fan_out
        digits = node_digits.astype(np.min_scalar_type(self.fan_out))[
            hashes >> HASH_BITS
        ]
        counts = np.bincount(digits)
        used_digits = np.flatnonzero(counts)
        receivers = sender + (used_digits - node_digits[sender]) * stride
        indices = np.split(
            digits.argsort(kind="stable"), counts[used_digits].cumsum()[:-1]
        )
        return dict(zip(receivers.tolist(), indices))


class _HashIndex:
    """Distinct hashes, each with its first known occurrence and whether it spans blocks."""

    def __init__(
        self,
        number: int,
        hashes: np.ndarray,
        sources: np.ndarray,
        source_positions: np.ndarray,
    ) -> None:
        self.number, self.hashes = number, hashes
        self.sources = sources
        self.source_positions = source_positions
        self.is_shared = np.zeros(len(hashes), bool)

    def requests(self, topology: _ShuffleTopology, level: int) -> list[tuple]:
        """Build one request message per receiver on the next level."""
        requests = []
        for receiver, indices in topology.routes(
            self.number, level, self.hashes
        ).items():
            deltas = (
                _delta_encode(values[indices])
                for values in (self.sources, self.source_positions)
            )
            requests.append(
                (self.number, receiver, *_pack_message(self.hashes[indices], *deltas))
            )
        return requests

    def learn(
        self,
        responses: pa.Table,
        topology: _ShuffleTopology,
        level: int,
        sent_codes: np.ndarray,
    ) -> None:
        """Update the first occurrences of the hashes at ``sent_codes`` from ``responses``."""
        routes = topology.routes(self.number, level, self.hashes[sent_codes])
        for receiver, (deltas, *first_seen) in zip(
            responses["answerer"].to_pylist(), _unpack_messages(responses)
        ):
            codes = sent_codes[routes[receiver][deltas.cumsum()]]
            self.sources[codes], self.source_positions[codes] = first_seen
            self.is_shared[codes] = True


class _BlockIndex(_HashIndex):
    """Index of a block's hash occurrences, factorized independently of input row order.

    Filtering to a single ``wave`` preserves the relative order of the distinct hashes.
    """

    def __init__(
        self,
        table: pa.Table,
        extract_occurrences: Callable[[pa.Table], Occurrences],
        num_shards: int,
        wave: int = 0,
        num_waves: int = 1,
    ) -> None:
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        self.rows, self.positions, hashes = extract_occurrences(table)
        hashes = _fast_mod(hashes, num_shards << HASH_BITS).view(np.int64)
        if num_waves > 1:
            in_wave = np.flatnonzero(_fast_mod(hashes, num_waves) == wave)
            self.rows, self.positions, hashes = (
                self.rows[in_wave],
                self.positions[in_wave],
                hashes[in_wave],
            )
        self.doc_ids = table["doc_id"].to_numpy()[self.rows]
        self.numbers, self.firsts = _factorize(hashes)
        distinct = (
            values[self.firsts] for values in (hashes, self.doc_ids, self.positions)
        )
        super().__init__(table["block"][0].as_py(), *distinct)


class _RelayIndex(_HashIndex):
    """Merged requests for one relay or shard, factorized independently of arrival order."""

    def __init__(self, requests: pa.Table) -> None:
        requests = requests.sort_by("asker")
        payloads = _unpack_messages(requests)
        hashes = np.concatenate([payload[0] for payload in payloads])
        doc_ids, positions = np.hstack(
            [payload[1:].cumsum(axis=1) for payload in payloads]
        )
        codes, first_indices = _factorize(hashes)
        min_doc_ids = doc_ids[first_indices]
        np.minimum.at(min_doc_ids, codes, doc_ids)
        min_indices = np.flatnonzero(doc_ids == min_doc_ids[codes])
        first_indices[codes[min_indices]] = min_indices
        node_id = requests["answerer"][0].as_py()
        super().__init__(
            node_id, hashes[first_indices], min_doc_ids, positions[first_indices]
        )
        self.is_shared = np.bincount(codes) > 1
        codes_by_requester = np.split(
            codes, counts_to_offsets(requests["size"].to_numpy())[1:-1]
        )
        self.asked = dict(zip(requests["asker"].to_pylist(), codes_by_requester))

    def answers(self) -> list[tuple]:
        """Build a response with first occurrences for each request that has shared hashes."""
        responses = []
        for requester, requested_codes in self.asked.items():
            indices = np.flatnonzero(self.is_shared[requested_codes])
            if len(indices):
                codes = requested_codes[indices]
                deltas = _delta_encode(indices)
                packed = _pack_message(
                    deltas, self.sources[codes], self.source_positions[codes]
                )
                responses.append((requester, self.number, *packed))
        return responses


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative values in order of appearance; return the codes and their first indices.

    Uses sorting because nearly all values are distinct, so a hash table would incur a cache miss on
    every lookup.
    """
    indices = np.arange(len(values))
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits < 64:
        # Pack each value's index into the low bits to make the default sort stable.
        sorted_values = values << index_bits
        sorted_values |= indices
        sorted_values.sort()
        order = sorted_values & ((1 << index_bits) - 1)
        sorted_values >>= index_bits
    else:
        order = values.argsort(kind="stable")
        sorted_values = values[order]
    tie_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    run_starts = np.maximum.accumulate(
        tie_indices * (np.diff(tie_indices, prepend=-2) > 1)
    )
    duplicate_indices = order[tie_indices + 1]
    is_first = np.ones(len(values), bool)
    is_first[duplicate_indices] = False
    codes = is_first.cumsum(out=indices)
    codes -= 1
    codes[duplicate_indices] = codes[order[run_starts]]
    return codes, np.flatnonzero(is_first)


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor``. NumPy vectorizes division by a scalar, but not modulo."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Return the first value followed by the differences between consecutive values."""
    return np.concatenate([values[:1], values[1:] - values[:-1]])


def _pack_message(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> tuple[int, bytes]:
    """Pack three arrays as (length, zstd bytes), byte-shuffled so small integers compress well."""
    values = np.stack([first, second, third]).astype("<i8", copy=False)
    byte_planes = values.view(np.uint8).reshape(-1, 8).T
    return len(first), pa.compress(
        np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
    )


def _unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    payloads = []
    for size, packed in zip(
        messages["size"].to_pylist(), messages["packed"].to_pylist()
    ):
        byte_planes = np.frombuffer(
            pa.decompress(packed, 3 * size * 8, "zstd"), np.uint8
        ).reshape(8, -1)
        payloads.append(
            np.stack(list(byte_planes), axis=1).view("<i8").reshape(3, size)
        )
    return payloads


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )
