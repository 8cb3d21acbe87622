"""A range coder for token ids that mixes predictions of order 0 to 2.

A chunk of ids is stored with its own model:

- order 2: the id that most often follows two ids (pairs share a limited number of slots);
- order 1: the id that most often follows one id;
- order 0: each id's share of the chunk.

Both guesses come with a level that says how often they are right. For each pair
of levels, the model holds how the three orders share the range: an id is coded as
the one or the other guess, or else by its own share.

Ids are cut into blocks that carry a checksum. With the chunk's model, any block
can be read alone. All blocks of a chunk are coded side by side: each step codes one
id of every block with array operations.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK_IDS = 1024
#: Two bits tell how often a guess is right: in less than a quarter of all cases, less than half of them, and so on.
LEVEL_BITS = 2
LEVELS = 1 << LEVEL_BITS
#: How an id is coded: as what follows two ids, as what follows one, or by its own share.
AFTER_TWO, AFTER_ONE, ALONE = range(3)
KINDS = 3
#: The kinds share 2 ** KIND_BITS units under each pair of levels.
KIND_BITS = 8
#: Ids share up to 2 ** MOST_BITS units, so that both parts of an id fit into one 32-bit word.
MOST_BITS = 24
#: Steps that are prepared at once.
STEPS = 8
#: What a stored model consists of.
MODEL_PARTS = ("shares", "after_one", "after_two", "kinds")
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)


def _starts(widths: np.ndarray) -> np.ndarray:
    return np.cumsum(widths, axis=-1) - widths


class _Model:
    """A chunk's predictions, as arrays to look things up in. Ids are given by rank, their place in the chunk's list."""

    def __init__(self, shares: np.ndarray, after_one: np.ndarray, after_two: np.ndarray, kinds: np.ndarray):
        self.shares, self.share_starts = shares.astype(np.uint64), _starts(shares.astype(np.uint64))
        self.after_one, self.after_two = after_one.astype(np.int64), after_two.astype(np.int64)
        kinds = kinds.astype(np.uint64).reshape(-1, KINDS)
        self.kinds, self.kind_starts = kinds.ravel(), _starts(kinds).ravel()
        self.bits = np.uint64(int(shares.sum()).bit_length() - 1)
        self.kind_bits = np.tile(np.array([0, 0, self.bits], np.uint64), LEVELS ** 2)

    def guess(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What follows two ids, what follows the last one, and both levels in one number."""
        two, one = self.after_two[_slot(before, last, len(self.after_two))], self.after_one[last]
        levels = (two & (LEVELS - 1)) << LEVEL_BITS | one & (LEVELS - 1)
        return two >> LEVEL_BITS, one >> LEVEL_BITS, levels


def _slot(before: np.ndarray, last: np.ndarray, slots: int) -> np.ndarray:
    """The slot of a pair of ids; slots are a power of two."""
    return (last * 40503 + before * 30011) & (slots - 1)


def _followers(context: np.ndarray, rank: np.ndarray, contexts: int, ranks: int) -> np.ndarray:
    """The rank that follows each context most often, times LEVELS, plus its level."""
    pairs = context.astype(np.uint32 if contexts * ranks <= 1 << 32 else np.uint64)
    pairs *= pairs.dtype.type(ranks)
    pairs += rank
    pairs = pairs.ravel()
    pairs.sort()
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    times = np.diff(first, append=len(pairs))
    known, follower = np.divmod(pairs[first].astype(np.int64), ranks)
    group = np.flatnonzero(np.diff(known, prepend=-1))
    most, follower = np.divmod(np.maximum.reduceat(times * ranks + follower, group), ranks)
    found = np.zeros(contexts, np.int64)
    found[known[group]] = follower * LEVELS + LEVELS * most // (np.add.reduceat(times, group) + 1)
    return found


def _shared(counts: np.ndarray, units: int) -> np.ndarray:
    """Deal units out by count along the last axis, at least one each; the largest count takes what is left."""
    total = np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    shares = 1 + counts * (units - counts.shape[-1]) // total
    np.put_along_axis(shares, counts.argmax(axis=-1, keepdims=True),
                      np.take_along_axis(shares, counts.argmax(axis=-1, keepdims=True), -1)
                      + units - shares.sum(axis=-1, keepdims=True), -1)
    return shares


class _Coder:
    """Carry-free range coding with 64-bit bounds; an id writes or reads one 32-bit word at most."""

    def __init__(self, blocks: int):
        self.low = np.zeros(blocks, np.uint64)
        self.range = np.full(blocks, np.iinfo(np.uint64).max)

    def narrow(self, bits: np.ndarray | np.uint64, start: np.ndarray, width: np.ndarray) -> None:
        """Cut the range into 2 ** bits units and move into [start, start + width)."""
        self.range >>= bits
        self.low += self.range * start
        self.range *= width

    def shift(self) -> tuple[np.ndarray, np.ndarray]:
        """The blocks whose upper word is final, and these words, which leave the bounds."""
        small = np.flatnonzero(self.range <= LOW_WORD)
        low = self.low[small]
        # A range across a word's bound is cut there, so that the upper word is final.
        left = LOW_WORD - (low & LOW_WORD)
        self.range[small] = np.maximum(np.minimum(self.range[small], left), np.uint64(1)) << WORD
        self.low[small] = low << WORD
        return small, low >> WORD


def _encode_blocks(model: _Model, ranks: np.ndarray, kinds: np.ndarray) -> list[bytes]:
    """Code each column of ``ranks`` as the given kinds."""
    blocks = ranks.shape[1]
    coder = _Coder(blocks)
    # Short numbers are sorted several times faster.
    owners = np.min_scalar_type(blocks)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, BLOCK_IDS, STEPS):
        kind, rank = kinds[at:at + STEPS].astype(np.int64), ranks[at:at + STEPS].astype(np.int64)
        bits = model.kind_bits[kind]
        starts = np.where(bits > 0, model.share_starts[rank], np.uint64(0))
        widths = np.where(bits > 0, model.shares[rank], np.uint64(1))
        for step in zip(model.kind_starts[kind], model.kinds[kind], bits, starts, widths, strict=True):
            coder.narrow(np.uint64(KIND_BITS), *step[:2])
            coder.narrow(*step[2:])
            small, written = coder.shift()
            steps.append((small.astype(owners), written.astype("<u4")))
    # Two more words fix the end.
    every = np.arange(blocks, dtype=owners)
    steps += [(every, word.astype("<u4")) for word in (coder.low >> WORD, coder.low & LOW_WORD)]
    owner = np.concatenate([small for small, _ in steps])
    words = np.concatenate([written for _, written in steps])
    order = np.argsort(owner, kind="stable")
    return [part.tobytes() for part in np.split(words[order], np.cumsum(np.bincount(owner, minlength=blocks))[:-1])]


def _decode_blocks(model: _Model, data: list[bytes]) -> np.ndarray:
    """The ranks of all blocks, a column each."""
    blocks = len(data)
    sizes = np.array([len(block) // 4 for block in data])
    # A damaged block may ask for more words than there are.
    words = np.frombuffer(b"".join(data) + bytes(4 * BLOCK_IDS + 8), "<u4").astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    coder = _Coder(blocks)
    code = words[at] << WORD | words[at + 1]
    at += 2
    # Where the second and the third kind start, by levels.
    one_from, alone_from = model.kind_starts[AFTER_ONE::KINDS], model.kind_starts[ALONE::KINDS]
    rank_at = np.repeat(np.arange(len(model.shares)), model.shares.astype(np.int64))
    ranks = np.empty((BLOCK_IDS, blocks), np.uint32)
    before = last = np.zeros(blocks, np.int64)

    for step in range(BLOCK_IDS):
        two, one, levels = model.guess(before, last)
        spot, unit = code - coder.low, coder.range >> np.uint64(KIND_BITS)
        alone = spot >= unit * alone_from[levels]
        kind = levels * KINDS + (spot >= unit * one_from[levels]) + alone
        coder.narrow(np.uint64(KIND_BITS), model.kind_starts[kind], model.kinds[kind])
        # Guessed ids have no bits of their own and stand at 0, where the first rank starts.
        bits = model.kind_bits[kind]
        spot = (code - coder.low) // (coder.range >> bits)
        # Only a damaged block points past the end.
        rank = rank_at.take(spot.view(np.int64), mode="clip")
        coder.narrow(bits, model.share_starts[rank], np.where(alone, model.shares[rank], np.uint64(1)))
        small, _ = coder.shift()
        code[small] = code[small] << WORD | words[at[small]]
        at[small] += 1
        before, last = last, np.where(alone, rank, np.where(kind == levels * KINDS, two, one))
        ranks[step] = last
    return ranks


def _listed(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in ascending order, each id's place among them, and how often each occurs."""
    if not len(ids) or ids.max() > 4 * len(ids):
        return np.unique(ids, return_inverse=True, return_counts=True)
    # Ids of a vocabulary are small numbers, which can be counted without sorting them.
    counts = np.bincount(ids)
    listed = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int64)
    place[listed] = np.arange(len(listed))
    return listed, place[ids], counts[listed]


def _fitted(ranks: np.ndarray, counts: np.ndarray, n_ids: int) -> tuple[dict, np.ndarray]:
    """The model of a chunk, as it is stored, and the kind of every id; two rows of zeros precede the ranks."""
    before, last, rank = ranks[:-2], ranks[1:-1], ranks[2:]
    slots = 1 << max((n_ids >> 9).bit_length(), 4)
    stored = {"shares": _shared(counts, 1 << min(max(len(counts).bit_length() + 2, 16), MOST_BITS)),
              "after_one": _followers(last, rank, len(counts), len(counts)),
              "after_two": _followers(_slot(before, last, slots), rank, slots, len(counts)),
              "kinds": np.ones((LEVELS ** 2, KINDS), np.int64)}
    model = _Model(**stored)
    kinds = np.empty(rank.shape, np.uint8)
    for at in range(0, BLOCK_IDS, STEPS):
        rows = slice(at, at + STEPS)
        two, one, levels = model.guess(before[rows].astype(np.int64), last[rows].astype(np.int64))
        by_one, by_two = one == rank[rows], two == rank[rows]
        # Where both guesses are right, the one that is right more often gives the id.
        by_two &= ~by_one | (levels >> LEVEL_BITS > levels & (LEVELS - 1))
        kinds[rows] = levels * KINDS + np.where(by_two, AFTER_TWO, np.where(by_one, AFTER_ONE, ALONE))
    found = np.bincount(kinds.ravel(), minlength=LEVELS ** 2 * KINDS).reshape(-1, KINDS)
    return stored | {"kinds": _shared(found, 1 << KIND_BITS).ravel()}, kinds


def encode_ids(ids: np.ndarray) -> dict:
    """Code a chunk of ids: their number, the ids by frequency, the model, and each block's bytes and checksum."""
    if not len(ids):
        return {"n_ids": 0, "by_frequency": b"", "model": dict.fromkeys(MODEL_PARTS, b""), "blocks": [], "checksums": []}
    listed, place, counts = _listed(ids)
    if len(listed) > 1 << MOST_BITS:
        raise ValueError(f"a chunk can't hold more than {1 << MOST_BITS} different ids")
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    blocks = -(-len(ids) // BLOCK_IDS)
    # Rank 0 fills the end of a short last block.
    filled = np.zeros(blocks * BLOCK_IDS, np.uint32)
    filled[:len(ids)] = rank[place]
    ranks = np.zeros((BLOCK_IDS + 2, blocks), np.uint32)
    ranks[2:] = filled.reshape(blocks, BLOCK_IDS).T
    del place, filled
    stored, kinds = _fitted(ranks, counts[order], len(ids))
    coded = _encode_blocks(_Model(**stored), ranks[2:], kinds)
    sums = [crc32(ids[at:at + BLOCK_IDS].astype("<u4").tobytes()) for at in range(0, len(ids), BLOCK_IDS)]
    return {"n_ids": len(ids), "by_frequency": listed[order].astype("<u4").tobytes(),
            "model": {name: stored[name].astype("<u4").tobytes() for name in MODEL_PARTS}, "blocks": coded, "checksums": sums}


def decode_ids(chunk: dict) -> np.ndarray:
    """The ids of a chunk; raises ValueError where a block doesn't match its checksum."""
    listed = np.frombuffer(chunk["by_frequency"], "<u4")
    if not chunk["n_ids"]:
        return listed[:0]
    model = _Model(**{name: np.frombuffer(chunk["model"][name], "<u4") for name in MODEL_PARTS})
    ids = listed[_decode_blocks(model, chunk["blocks"]).T.ravel()[:chunk["n_ids"]]]
    for number, expected in enumerate(chunk["checksums"]):
        if crc32(ids[number * BLOCK_IDS:(number + 1) * BLOCK_IDS].tobytes()) != expected:
            raise ValueError(f"block {number} doesn't match its checksum")
    return ids
