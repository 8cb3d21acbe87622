"""Access to a tokenizer inside tasks, and arrays of ids for many words at once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words that are handed to the tokenizer at a time.
WORD_BATCH = 1000
#: Pieces that the tokenizer gets as one text.
PIECE_BATCH = 100
#: Texts are split into words about so many bytes at a time.
PART_BYTES = 1 << 20
#: Such a tokenizer lowers letters and cuts words into runs of letters, single digits and runs of other characters.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
LETTER, DIGIT, OTHER = 1, 2, 3


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def tokenizer_definition(path: str) -> str:
    """The tokenizer as text, which the driver reads once and tasks build their encoders from."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_classes() -> np.ndarray:
    """The class of each byte in a word of ASCII and Latin-1 letters; 0 for bytes that such a word doesn't hold.

    Latin-1 letters are 0xC3 and a second byte, but for the signs for times and divided by. An apostrophe
    may start a piece like 's, which depends on what follows.
    """
    classes = np.zeros(256, np.uint8)
    classes[33:127] = [LETTER if chr(byte).isalpha() else DIGIT if chr(byte).isdigit() else OTHER for byte in range(33, 127)]
    classes[ord("'")] = 0
    classes[0x80:0xC0] = classes[0xC3] = LETTER
    classes[[0x97, 0xB7]] = 0
    return classes


class WordEncoder:
    """A tokenizer that splits at white space, built in a task and freed with it.

    Such a tokenizer drops white space, so a text's ids are those of its words in order.
    Where it also cuts words into runs of letters and other characters, each distinct run
    is encoded once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.added = [token["content"] for token in parts["added_tokens"]]
        suffix, vocabulary = parts["model"].get("end_of_word_suffix"), parts["model"]["vocab"]
        # The one normalizer and splitting for which the classes of bytes tell what the tokenizer does to a word.
        self.cuts_pieces = bool(suffix) and parts["normalizer"] == NORMALIZER and parts["pre_tokenizer"] == PRE_TOKENIZER
        if self.cuts_pieces:
            self.classes, self.lower = _byte_classes(), np.arange(256, dtype=np.uint8)
            # Second bytes of Latin-1 letters differ by case as ASCII letters do.
            self.lower[[*range(65, 91), *range(0x80, 0x9F)]] += 32
            self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_piece[[number for piece, number in vocabulary.items() if piece.endswith(suffix)]] = True
            # The same model without the steps that are done once pieces are cut.
            self.piece_tokenizer = Tokenizer(self.tokenizer.model)
            self.piece_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        if not self.cuts_pieces:
            return self._encode_whole(words)
        words = words.cast(pa.large_string())
        in_pieces = self._in_pieces(words)
        ids, counts = self._encode_pieces(words.filter(pa.array(in_pieces)))
        more_ids, more_counts = self._encode_whole(words.filter(pa.array(~in_pieces)))
        place = np.where(in_pieces, np.cumsum(in_pieces) - 1, len(counts) + np.cumsum(~in_pieces) - 1)
        return gather(np.concatenate([ids, more_ids]), np.concatenate([counts, more_counts]), place)

    def _encode_whole(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), WORD_BATCH):
            part = words[at:at + WORD_BATCH].to_pylist()
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    def _in_pieces(self, words: pa.Array) -> np.ndarray:
        """Whether the classes of its bytes tell where the tokenizer cuts a word."""
        bounds, data = _bytes(words)
        known = np.ones(len(words), bool)
        known[np.searchsorted(bounds, np.flatnonzero(self.classes[data] == 0), side="right") - 1] = False
        for token in self.added:
            known &= ~pc.match_substring(words, token, ignore_case=True).to_numpy(zero_copy_only=False)
        return known

    def _encode_pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds, data = _bytes(words)
        classes = self.classes[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == DIGIT)
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        pieces = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.lower[data])).dictionary_encode()
        distinct, ids = pieces.dictionary.cast(pa.string()), [np.zeros(0, np.uint32)]
        sizes = np.diff(np.append(np.arange(0, len(distinct), PIECE_BATCH), len(distinct)))
        for text in spaced(distinct, sizes).to_pylist():
            # This call leaves out the places of ids in the text, which would take longer than the ids.
            found, = self.piece_tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
        ids = np.concatenate(ids)
        counts = np.diff(np.flatnonzero(self.ends_piece[ids]), prepend=-1)
        flat, piece_ids = gather(ids, counts, pieces.indices.to_numpy())
        return flat, np.diff(_offsets(piece_ids)[np.searchsorted(edges, bounds)])

    def pieces(self) -> pa.Array:
        """The text of every id, by id."""
        tokenizer = self.tokenizer
        table = np.full(tokenizer.get_vocab_size(with_added_tokens=True), "", dtype=object)
        for piece, number in tokenizer.get_vocab(with_added_tokens=True).items():
            table[number] = piece
        return pa.array(table, pa.string())


def document_groups(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[pa.Array, pa.Array, int]]:
    """Ids and texts of whole documents, in order, cut where a group reaches ``chars`` code points.

    Batches hold the documents' ids, their texts and the number of the partition, which comes along.
    """
    ids, texts, size = [], [], 0
    for batch in batches:
        if not len(batch):
            continue
        partition, start = batch.column(2)[0].as_py(), 0
        ends = np.cumsum(pc.utf8_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        while start < len(batch):
            done = int(ends[start - 1]) if start else 0
            # The document that reaches the size still belongs to the group.
            end = int(np.searchsorted(ends, done + chars - size)) + 1
            ids.append(batch.column(0)[start:end])
            texts.append(batch.column(1)[start:end])
            if end > len(batch):
                size += int(ends[-1]) - done
                break
            group = pa.concat_arrays(ids), pa.concat_arrays(texts), partition
            ids, texts, size, start = [], [], 0, end
            yield group
    if ids:
        yield pa.concat_arrays(ids), pa.concat_arrays(texts), partition


def _bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts and the last one ends, and the bytes of all."""
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if bounds[-1] else np.zeros(0, np.uint8)
    return bounds - bounds[0], data


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, cut out of their bytes at once, and words per text."""
    bounds, data = _bytes(texts.cast(pa.large_string()).fill_null(""))
    # Tab is 9 and carriage return 13; smaller bytes wrap around to large ones.
    inside = (data != 32) & (data - np.uint8(9) > 4)
    # A word starts, or ends, where a text does or where white space meets other bytes.
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    begins = inside[edges[:-1]]
    starts, sizes = edges[:-1][begins], np.diff(edges)[begins]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(_offsets(sizes)), pa.py_buffer(data[inside]))
    return words, np.diff(np.searchsorted(starts, bounds))


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts at ASCII white space: a code per word, the distinct words by code, and words per text."""
    # Part by part, so that little is held beside the words.
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES)) + 1
    found = [_words(texts[a:b]) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True) if b > a]
    coded = pa.chunked_array([words for words, _ in found], pa.large_string()).dictionary_encode()
    codes = np.concatenate([np.zeros(0, np.int32), *(part.indices.to_numpy() for part in coded.chunks)])
    distinct = coded.chunk(coded.num_chunks - 1).dictionary if coded.num_chunks else pa.array([], pa.large_string())
    return codes, distinct, np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in found)])


def _offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some runs starts, and where the last one ends."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])


def gather(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a sequence of words given by code, and the number of ids of each of these words."""
    taken = pa.LargeListArray.from_arrays(_offsets(counts), pa.array(ids)).take(pa.array(codes))
    return taken.flatten().to_numpy(), np.diff(taken.offsets.to_numpy())


def spaced(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Texts of so many words each, with a space between two words."""
    return pc.binary_join(pa.ListArray.from_arrays(_offsets(counts).astype(np.int32), words), " ")
