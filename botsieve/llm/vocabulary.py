"""A byte-level BPE vocabulary that encodes pre-tokens by direct lookup, falling back to BPE merges."""

import base64
import random
from array import array
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Entry count and key size limits for each Python worker's pre-token encoding cache, which uses about 100 MB.
MAX_CACHED_PRETOKENS = 400_000
MAX_CACHED_PRETOKEN_BYTES = 40


class PerfectHash:
    """A minimal perfect hash that maps n known keys to slots 0 to n - 1. Unknown keys map to an arbitrary slot.

    Keys are bucketed by hash. For each bucket, largest first, a search finds a pilot that maps all its keys to free
    slots (Pibiri and Trani, "PTHash", 2021). Single-key buckets need no search, as a pilot can map one key to any slot.
    """

    PRIME = 2**32 - 5

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = set(map(xxh3_64_intdigest, keys))
        if len(hashes) < len(keys):
            raise ValueError("the keys must have distinct hashes")
        size = len(keys)
        buckets = defaultdict(list)
        for key_hash in sorted(hashes):
            buckets[(key_hash >> 32) % size].append(key_hash)
        self._pilots = np.zeros(size, np.uint64)
        free_slots = set(range(size))
        rng = random.Random(0)
        for bucket_id, bucket_hashes in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_hashes) == 1:
                self._pilots[bucket_id] = bucket_hashes[0] ^ free_slots.pop()
                continue
            slots: set[int] = set()
            while len(slots & free_slots) < len(bucket_hashes):
                self._pilots[bucket_id] = pilot = rng.getrandbits(64)
                slots = {
                    (key_hash ^ pilot) % self.PRIME % size for key_hash in bucket_hashes
                }
            free_slots -= slots

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
        size = len(self._pilots)
        return (hashes ^ self._pilots[(hashes >> 32) % size]) % self.PRIME % size


class Vocabulary:
    """BPE tokens indexed by rank. A token's rank is both its id and its position in the merge order."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        self._hash = PerfectHash(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, pretokens: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode each pre-token as packed 32-bit token ids. Pre-tokens already in the vocabulary skip BPE merging."""
        pieces = pretokens.to_numpy(zero_copy_only=False).tolist()
        candidate_ids = self._id_in_slot[self._hash.slots(pieces)]
        is_token = pc.equal(self.tokens.take(candidate_ids), pretokens)
        merge = self._merge
        cached_merge = self._remembered_merge
        merged_ids = [
            (
                None
                if in_vocab
                else (
                    cached_merge(piece)
                    if len(piece) <= MAX_CACHED_PRETOKEN_BYTES
                    else merge(piece)
                )
            )
            for piece, in_vocab in zip(
                pieces, is_token.to_numpy(zero_copy_only=False).tolist(), strict=True
            )
        ]
        single_token_ids = (
            pa.array(candidate_ids)
            .view(pa.binary(candidate_ids.itemsize))
            .cast(pa.large_binary())
        )
        return pc.if_else(
            is_token, single_token_ids, pa.array(merged_ids, pa.large_binary())
        )

    def __getstate__(self) -> dict[str, object]:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_remembered_merge"
        }

    @cached_property
    def _remembered_merge(self) -> Callable[[bytes], bytes]:
        return lru_cache(MAX_CACHED_PRETOKENS)(self._merge)

    def _merge(self, piece: bytes) -> bytes:
        """Merge adjacent symbols, lowest rank first and then leftmost, in O(n log n) time for n bytes.

        Symbols form a doubly linked list indexed by start offset. The heap holds the pairs that form a token;
        an entry is stale once its rank no longer matches ``pair_rank``.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pair_rank = [
            get_rank(piece[start : start + 2]) for start in range(size - 1)
        ] + [None]
        heap = [
            (rank, start) for start, rank in enumerate(pair_rank) if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, start = heappop(heap)
            if pair_rank[start] != rank:
                continue
            right = next_start[start]
            pair_rank[right] = None
            next_start[start] = end = next_start[right]
            prev_start[end] = start
            pair_rank[start] = rank = (
                get_rank(piece[start : next_start[end]]) if end < size else None
            )
            if rank is not None:
                heappush(heap, (rank, start))
            if start:
                left = prev_start[start]
                pair_rank[left] = rank = get_rank(piece[left:end])
                if rank is not None:
                    heappush(heap, (rank, left))
        ids, start = array("i"), 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids.tobytes()
