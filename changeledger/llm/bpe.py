"""BPE encoding and decoding that encodes shared text once.

Texts are cut into chunks where a rolling hash of the last bytes says so, so that the same passage gives the
same chunks wherever it stands.  A task remembers the encoding of chunks and of words, and encodes only what
it has not seen.  A cut may fall inside a word.  The pieces left and right of such a cut are joined again, and
encoded as the words that they form, until the join ends at white space on both sides: the tokenizer never
looks across white space, so from there on the result agrees with encoding the text as a whole.

Rows: a NULL or empty text has no tokens and decodes to the empty string.  Ids may repeat or be NULL.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeledger.llm.words import small_batches

#: A cut follows about one in so many bytes.
CHUNK_BYTES = 2048
#: Remembered words and chunk bytes per Python worker; older ones are forgotten first.
WORDS_HELD = 120_000
CHUNK_BYTES_HELD = 16 << 20

_BLANKS = b" \t\n\x0b\x0c\r"
#: A word that ends in a letter or digit, and the punctuation behind it; the tokenizer splits there.
_PUNCTUATED = re.compile(rb"(.*(?:[a-z0-9]|\xc3[\x9f-\xb6\xb8-\xbf]))([.,!?;:%$#&*|]+)", re.DOTALL)
#: Lower-case Latin letters only: one piece for the tokenizer, which its normaliser leaves as it is.
_LETTERS = re.compile(r"[a-z\u00df-\u00f6\u00f8-\u00ff]+")
_PROBE = "Tion\t\u00e9t\u00e9.,  x9!! it's\n\u00dcber-***"
_ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def cut_points(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Where chunks end: after the bytes whose last eight hash to a multiple of ``chunk_bytes``."""
    if len(data) <= 8:
        return [len(data)]
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    # Two-step doubling gives a hash of each eight consecutive bytes.
    pairs = raw[:-1] * np.uint32(0x01000193) + raw[1:]
    fours = pairs[:-2] * np.uint32(0x85EBCA6B) + pairs[2:]
    eights = fours[:-4] * np.uint32(0xC2B2AE35) + fours[4:]
    eights ^= eights >> np.uint32(15)
    eights *= np.uint32(0x2C1B3C6D)
    cuts = np.flatnonzero((eights >> np.uint32(8)) % np.uint32(chunk_bytes) == 0) + 8
    return [*(int(c) for c in cuts if c < len(data)), len(data)]


class ChunkEncoder:
    """Encodes texts by remembered words and chunks.

    It serves tokenizers that lower-case, drop white space and part letters from punctuation, and refuses a
    file that does not.

    An encoding is a pair of strings: the ids in decimal and the decoded tokens, a space before each.  So the
    encodings of neighbouring words join by plain concatenation.
    """

    def __init__(self, tokenizer_file: str, words_held: int = WORDS_HELD, bytes_held: int = CHUNK_BYTES_HELD):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words_held, self.bytes_held = words_held, bytes_held
        self.forget()
        self.names: dict[int, str] = {}
        self.tokens_of = self.tokenizer.model.tokenize
        to_pieces = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: to_pieces(chr(c))[0][0] for c in (*range(0xDF, 0xF7), *range(0xF8, 0x100))}
        if self.encode(_PROBE)[:2] != self._direct(_PROBE):
            raise ValueError(f"{tokenizer_file} does not encode words one by one")

    def forget(self) -> None:
        """Drop all remembered words and chunks."""
        self.words: dict[bytes, tuple[str, str]] = {}
        self.older: dict[bytes, tuple[str, str]] = {}
        self.chunks: dict[bytes, tuple] = {}
        self.chunk_bytes = 0

    def _direct(self, text: str) -> tuple[int, str]:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), " ".join(map(str, ids))

    def _name(self, token: int) -> str:
        name = self.names.get(token)
        if name is None:
            name = self.names[token] = " " + self.tokenizer.decode([token], skip_special_tokens=False)
        return name

    def _encode_whole(self, word: bytes) -> tuple[str, str]:
        parted = _PUNCTUATED.fullmatch(word)
        if parted is not None and b"<|" not in word:
            core, marks = self._encode_words([parted[1]]), self._encode_words([parted[2]])
            return core[0] + marks[0], core[1] + marks[1]
        text = word.decode()
        if _LETTERS.fullmatch(text):
            ids = [t.id for t in self.tokens_of(text.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return "".join([f" {i}" for i in ids]), "".join(map(self._name, ids))

    def _word(self, word: bytes) -> tuple[str, str]:
        """Encode a word that is not among the newer ones, and remember it."""
        found = self.older.get(word) or self._encode_whole(word)
        if len(self.words) >= self.words_held:
            self.older, self.words = self.words, {}
        self.words[word] = found
        return found

    def _encode_words(self, words: list[bytes]) -> tuple[str, str]:
        parts = list(map(self.words.get, words))
        if None in parts:
            parts = [p or self.words.get(w) or self._word(w) for p, w in zip(parts, words, strict=True)]
        return "".join([p[0] for p in parts]), "".join([p[1] for p in parts])

    def _chunk(self, chunk: bytes) -> tuple[bytes, tuple[str, str] | None, bytes]:
        """Bytes before the first blank, the encoded whole words, and bytes after the last blank.

        A chunk without white space has no middle: all of it is the first part.
        """
        found = self.chunks.get(chunk)
        if found is None:
            first = re.search(rb"[ \t\n\x0b\x0c\r]", chunk)
            if first is None:
                found = (chunk, None, b"")
            else:
                words = chunk[first.start():].split()
                tail = words.pop() if words and chunk[-1] not in _BLANKS else b""
                found = (chunk[:first.start()], self._encode_words(words), tail)
            if self.chunk_bytes > self.bytes_held:
                self.chunks, self.chunk_bytes = {}, 0
            self.chunks[chunk] = found
            self.chunk_bytes += 10 * len(chunk)
        return found

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, ids joined by one space, and decoded text of a whole text."""
        data = text.encode()
        if b"<|" not in data:  # else it may hold the name of a special token, where case counts
            data = data.lower()
        parts, joint, at = [], b"", 0
        for end in cut_points(data):
            head, middle, tail = self._chunk(data[at:end])
            joint += head
            if middle is not None:  # white space follows the head, so the join is complete
                if joint:
                    parts.append(self._encode_words([joint]))
                parts.append(middle)
                joint = tail
            at = end
        if joint:
            parts.append(self._encode_words([joint]))
        ids = "".join([p[0] for p in parts])
        return ids.count(" "), ids[1:], "".join([p[1] for p in parts])[1:]


#: One encoder for each tokenizer file and worker.  Each task forgets its words at the end, so that a worker
#: which goes on to other work holds no memory for this one.
_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder_for(tokenizer_file: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = ChunkEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_tokens, ids array<int>, decoded``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        for batch in small_batches(batches):
            found = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            ids = [np.array(f[1].split(), np.int32) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([f[2] for f in found], pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])
        encoder.forget()

    return _ids_and_texts(docs).mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of the same encoding: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in small_batches(batches):
            found = [(n, sha(ids), sha(decoded)) for n, ids, decoded in
                     (encoder.encode(t or "") for t in batch.column(1).to_pylist())]
            counts, ids, decoded = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        encoder.forget()

    return _ids_and_texts(docs).mapInArrow(encode, _ENCODED)


def _ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("cast(doc_id as long) doc_id", "text")
