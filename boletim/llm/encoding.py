"""Exact tokenizer output at a fraction of the cost, by encoding each distinct word once.

Tokenizers of the `tokenizers` library split a text at white space before they
merge anything, so the ids of a text are those of its words, one after the
other.  Workers keep the ids of words they have seen.  Words of Latin script go
through tiktoken where the vocabulary can be written as its ranks, which merges
the same pairs several times as fast.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np

#: Words with their leading blanks, for tokenizers that keep white space.
SPACED_WORDS = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+|[ \t\n\r\f\v]+")
#: White space outside ASCII, and control characters that only some libraries count as white space.
UNUSUAL_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Words that a worker remembers, which bounds its memory, and the longest that it keeps.
MAX_WORDS, MAX_WORD = 1_000_000, 200
#: A control character that no word holds stands between words that are encoded together.
MARK = "\x1f"
#: Words whose lower case, composition and kind of letters are the same in every library.
LATIN_WORD = re.compile("[\x21-\x7e\xa1-\u017f\u2010-\u2027]+")
#: What ends a word in vocabularies that tell word ends from other places.
WORD_END = "</w>"


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, read once and sent to the tasks that need it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class RankedWords:
    """Encodes many words at once with tiktoken, from a vocabulary with word ends.

    A word's end becomes a byte of its own, ``MARK``, behind each piece of the
    word.  Tokens are then plain byte strings, and their ids their ranks.
    """

    def __init__(self, spec: dict):
        import regex
        import tiktoken

        alphabet, end = byte_alphabet(), MARK.encode()
        special = {token["content"] for token in spec["added_tokens"]}
        spell = lambda token: bytes(alphabet[c] for c in token.removesuffix(WORD_END)) + end * token.endswith(WORD_END)
        ranks = {spell(token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.between = "\x01"  # outside LATIN_WORD, and one token
        self.mark = ranks[self.between.encode() + end]

    @staticmethod
    def suits(spec: dict) -> bool:
        """Whether a tokenizer file is of the kind that can be written as ranks."""
        normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split = [p["type"] for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        return spec["model"].get("end_of_word_suffix") == WORD_END and normal == ["NFC", "Replace", "Lowercase"] and split == ["Split", "ByteLevel"]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        plain = unicodedata.normalize("NFC", f" {self.between} ".join([*words, ""])).lower()
        ids = self.encoding.encode_to_numpy(MARK.join([*self.pieces(plain), ""]), disallowed_special=()).astype("<u4")
        ends = (4 * np.flatnonzero(ids == self.mark)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]


class WordEncoder:
    """Encodes whole texts into token ids, as little-endian unsigned 32-bit integers.

    Texts with a special token or unusual white space go through the library
    in one piece, so results always equal the library's.
    """

    def __init__(self, vocabulary: str, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = keeps_space
        self.split = SPACED_WORDS.findall if keeps_space else str.split
        # The line feed keeps the mark apart from punctuation before it; where white space counts it is a token.
        self.between = "\n" + MARK + ("" if keeps_space else " ")
        self.mark = np.frombuffer(self._whole(self.between), "<u4")
        self.words: dict[str, bytes] = {}
        spec = json.loads(vocabulary)
        self.ranked = RankedWords(spec) if RankedWords.suits(spec) else None

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words, many at a time; those that could merge with the mark go alone."""
        if self.ranked:
            latin = [w for w in words if LATIN_WORD.fullmatch(w)]
            self.words.update(zip(latin, self.ranked.encode(latin)))
            words = words.difference(latin)
        alone = lambda w: len(w) > MAX_WORD or (self.keeps_space and (w[0] not in " \t\n\r\f\v" or w.isspace()))
        single = {w for w in words if alone(w)}
        self.words.update((w, self._whole(w)) for w in single)
        rest = list(words - single)
        runs = [rest[i : i + 512] for i in range(0, len(rest), 512)]
        for run, encoded in zip(runs, self.tokenizer.encode_batch_fast([self.between.join([*run, ""]) for run in runs], add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(ids == self.mark[-1])
            data, starts = ids.tobytes(), [0, *(4 * (ends + 1)).tolist()]
            self.words.update(zip(run, (data[a:b] for a, b in zip(starts, (4 * (ends + 1 - len(self.mark))).tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        plain = [not UNUSUAL_SPACE.search(text) and not any(s in text for s in self.special) for text in texts]
        parts = [self.split(text) if p else [] for text, p in zip(texts, plain)]
        if len(self.words) > MAX_WORDS:
            self.words = {}
        new = set().union(*parts).difference(self.words)
        self._learn(new)
        ids = [b"".join(map(self.words.__getitem__, words)) if p else self._whole(text) for text, words, p in zip(texts, parts, plain)]
        for word in new:
            if len(word) > MAX_WORD:
                del self.words[word]
        return ids


def worker_encoder(vocabulary: str, keeps_space: bool) -> WordEncoder:
    """The encoder of this worker process, with the words that its earlier tasks have met.

    Code of this package is sent anew with each task, so the encoder is kept on
    the tokenizer library's module, which stays loaded.
    """
    import tokenizers

    kept = tokenizers.__dict__.setdefault("_word_encoders", {})
    key = (hash(vocabulary), keeps_space)
    if key not in kept:
        kept[key] = WordEncoder(vocabulary, keeps_space)
    return kept[key]
