"""Byte-pair encoding and decoding of whole texts with a given vocabulary of whole-word BPE.

Encoding a word left to right needs little memory: the encoding of each prefix is that of a shorter
prefix and one last token, and a token may follow another exactly if their own texts, put together, are
encoded as just these two.  So one last token per prefix describes all encodings.  The distinct new
words of a batch are walked in sorted order, the depth-first order of their trie, and each word keeps the
states of the prefix that it shares with the word before.

Null and empty texts have no tokens and decode to an empty text.  Texts of any length are encoded whole;
repeated rows are encoded alike.  The vocabulary file is that of the ``tokenizers`` library: lower-cased
words split by its pattern, bytes as printable characters, and word ends marked.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.llm.common import column_names
from aidlens.llm.hashing import chunks

CACHED_WORDS = 1_000_000  # encodings that a Python worker holds; more are computed again
SPACE = r"\p{White_Space}"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself where printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Vocabulary and merges of a word BPE, and the trie walk over distinct words."""

    def __init__(self, definition: str):
        made = json.loads(definition)
        model = made["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in made["added_tokens"]}
        self.text = {i: t for t, i in (self.vocab | self.special).items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        # How and when each token comes about; single characters are there from the start.
        self.parts = {self.vocab[a + b]: (rank, self.vocab[a], self.vocab[b]) for rank, (a, b) in enumerate(pairs)}
        #: Tokens that their own text is encoded as; no other can come up.
        self.whole = {t: i for t, i in self.vocab.items() if i not in self.parts or self.merged(t) == [i]}
        #: The longest token that ends in given three characters; others have one or two.
        self.reach: dict[str, int] = {}
        for t in self.whole:
            chars = t.removesuffix(self.end)
            if len(chars) > 2:
                tail = chars[-3:] + t[len(chars):]
                self.reach[tail] = max(len(chars), self.reach.get(tail, 0))
        self.bytes = str.maketrans(byte_characters())
        self.split = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.follows: dict[tuple[int, int], bool] = {}
        # Encodings of words in byte characters, and of texts without white space, as 32-bit ids.
        self.encoded: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their texts meet.

        Goes back in time from the finished tokens: at each step the later of the two last merges is
        undone, and the pieces that then touched mustn't have had an earlier merge of their own."""
        if (left, right) in self.follows:
            return self.follows[left, right]
        if len(self.follows) > CACHED_WORDS:
            self.follows.clear()
        start, a, b, until = (-1, 0, 0), left, right, len(self.merges)
        while self.merges.get((a, b), until) >= until:
            made_a, made_b = self.parts.get(a, start), self.parts.get(b, start)
            if made_a[0] == made_b[0] == -1:
                break
            if made_a[0] > made_b[0]:
                until, a = made_a[0], made_a[2]
            else:  # of equal merges the left one comes first, so a tie goes against the right token
                until, b = made_b[0] + 1, made_b[1]
        else:
            self.follows[left, right] = False
            return False
        self.follows[left, right] = True
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word."""
        vocab, reach, known, follow, out = self.whole, self.reach, self.follows, self.may_follow, {}
        last: list[tuple[int, int]] = [(-1, 0)]  # for each prefix: its last token and where that begins
        before = ""

        def step(word: str, stop: int, mark: str) -> tuple[int, int]:
            longest = reach.get(word[stop - 3:stop] + mark, 2) if stop > 2 else stop
            for start in range(max(0, stop - longest), stop):
                token = vocab.get(word[start:stop] + mark)
                if token is not None and (not start or known.get((last[start][0], token))
                                          or follow(last[start][0], token)):
                    return token, start
            raise ValueError(f"the vocabulary has no character for the end of {word[:stop]!r}")

        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[min(shared, len(word) - 1) + 1:]
            for stop in range(len(last), len(word)):
                last.append(step(word, stop, ""))
            token, start = step(word, len(word), self.end)
            ids = [token]
            while start:
                token, start = last[start]
                ids.append(token)
            out[word] = array("i", ids[::-1]).tobytes()
            before = word[:-1]
        return out

    def merged(self, text: str) -> list[int]:
        """A token's text merged step by step, lowest rank first."""
        ends = text.endswith(self.end)
        chars = list(text.removesuffix(self.end))
        ids = [self.vocab[c + self.end * (ends and i == len(chars) - 1)] for i, c in enumerate(chars)]
        while len(ids) > 1:
            rank, i = min((self.merges.get(pair, len(self.merges)), i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == len(self.merges):
                break
            ids[i:i + 2] = [self.vocab[self.text[ids[i]] + self.text[ids[i + 1]]]]
        return ids

    def pieces(self, chunk: str) -> list[str]:
        """The words of a text without white space, in byte characters."""
        if chunk.isascii():
            if chunk.isalpha():
                return [chunk.lower()]
        else:
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")  # sigma, whatever follows it
        return [w.encode().decode("latin-1").translate(self.bytes) for w in self.split.findall(chunk.lower())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; a special token's string stands for that token."""
        parts = [self.segments(t) for t in texts]
        new = set().union(*parts).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set().union(*parts)
        found = {c: self.pieces(c) for c in new if c not in self.special}
        words = {w for p in found.values() for w in p}
        if len(self.encoded) + len(words) > CACHED_WORDS:
            self.encoded.clear()
        self.encoded |= self.encode_words(words.difference(self.encoded))
        for c in new:
            self.known[c] = (np.int32(self.special[c]).tobytes() if c in self.special
                             else b"".join([self.encoded[w] for w in found[c]]))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]

    def segments(self, text: str) -> list[str]:
        """A text cut at white space and around special tokens."""
        if "<|" in text and self.marks.search(text):
            cut = regex.split(f"({self.marks.pattern})", text)
            return [c for x in cut for c in ([x] if x in self.special else self.segments(x))]
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # which Python takes for white space
            return [c for c in regex.split(f"{SPACE}+", text) if c]
        return text.split()

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.text.__getitem__, ids.tolist()))


_encoder: dict[str, WordEncoder] = {}  # of this worker: the last vocabulary used


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids",
                      decoded: str | None = "decoded_text") -> DataFrame:
    """``docs`` with the token ids of ``text`` and, unless its name is None, the text decoded from them.

    Columns that already have those names are replaced."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    definition = docs.sparkSession.sparkContext.broadcast(content)  # one file of a few MB
    key = hashlib.sha256(content.encode()).hexdigest()
    added = [ids] + [decoded] * bool(decoded)
    kept = [f for f in docs.schema.fields if f.name.lower() not in {a.lower() for a in added}]
    names = [f.name for f in kept]
    (body,) = column_names(docs, "body")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoder:
            _encoder.clear()
            _encoder[key] = WordEncoder(definition.value)
        encoder = _encoder[key]
        for batch in batches:
            for start, stop in chunks(batch.column(body)):
                rows = batch.slice(start, stop - start)
                found = encoder.encode([t or "" for t in rows.column(body).to_pylist()])
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns = [pa.ListArray.from_arrays(ends, np.concatenate(found))]
                if decoded:
                    columns.append(pa.array(map(encoder.decode, found), pa.string()))
                yield pa.RecordBatch.from_arrays([*[rows.column(n) for n in names], *columns], [*names, *added])

    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))]
                          + [T.StructField(decoded, T.StringType())] * bool(decoded))
    return docs.select(*names, F.col(text).alias(body)).mapInArrow(run, schema)
