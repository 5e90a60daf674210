"""Batch tokenization that matches the tokenizer library but encodes each distinct word only once.

A *pre-token* is a word with its leading whitespace, or the remainder of a word starting at a period
or comma. No token crosses a pre-token boundary, so a text's ids are the concatenated ids of its
pre-tokens. This is validated against the vocabulary when a tokenizer is opened, and tokenizers
that violate it are rejected.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Size limit for each Python worker's cache of encoded words (about a million entries).
REMEMBERED_BYTES = 32 * 1024 * 1024

_WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_SPACE_MARKER = "▁"
# The last UTF-8 byte of each whitespace character. It is always safe not to split after these.
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[[c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]] = True
_MAY_END_SPACE[_SPACE_MARKER.encode()[-1]] = True
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_CROSS_BOUNDARY_PATTERN = re.compile(r"\S[ \n]|[A-Za-z][.,]")
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
# SentencePiece's normalizer_spec {add_dummy_prefix: false}. Appending it to a model overrides the
# original setting, because protobuf keeps the last value of a field.
_WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PROBE_TEXTS = (
    "One word",
    "  It's 12  o'clock.\n\nNext\tline, \n é ﬁne  end  ",
    "\nx.y,'s.. ",
)


class Tokenizer(ABC):
    """A tokenizer whose file is serialized with each task and loaded once per Python worker."""

    suffix: str
    size: int
    # Prefix that the library prepends to non-empty texts.
    text_prefix = ""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._remembered = _WORD_IDS_SCHEMA.empty_table()

    def __reduce__(self) -> tuple:
        return _load_tokenizer, (self.suffix, self._content)

    @abstractmethod
    def library_ids(self, text: str) -> list[int]:
        """Encode a full text with the underlying library, without BOS or EOS tokens."""

    @abstractmethod
    def merge(self, pre_tokens: list[str]) -> Iterable[list[int]]:
        """Apply the library's BPE merges and return the token ids of each pre-token."""

    @abstractmethod
    def vocabulary(self) -> list[str]:
        """Return the decoded text of each token."""

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned dtype that fits every token id."""
        return np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens and each text's offset into them. Null texts have no pre-tokens."""
        texts = texts.fill_null("").cast(pa.large_string())
        if self.text_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self.text_prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        text_offsets, utf8 = _get_offsets_and_data(texts)
        space_indices = np.flatnonzero((utf8 == ord(" ")) | (utf8 == ord("\n")))
        is_boundary = np.zeros(len(utf8) + 1, bool)
        is_boundary[space_indices] = ~_MAY_END_SPACE[utf8[space_indices - 1]]
        punct_indices = np.flatnonzero((utf8 == ord(".")) | (utf8 == ord(",")))
        is_boundary[punct_indices] = _IS_LETTER[utf8[punct_indices - 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8)
        )
        return pieces.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and per-text offsets."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        offsets, ids = _get_offsets_and_data(
            self._packed_ids(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        offsets = offsets[text_offsets] // self.id_type.itemsize
        ids_with_eos = np.insert(ids.view(self.id_type), offsets[1:], eos_id)
        return ids_with_eos, offsets + np.arange(len(offsets))

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return byte-packed token ids for distinct ``words``, encoding only cache misses."""
        match_indices = pc.index_in(self._remembered["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        encoded = self.merge(new_words.to_numpy(zero_copy_only=False).tolist())
        type_code = self.id_type.char
        new_ids = pa.array(
            [array(type_code, ids).tobytes() for ids in encoded], pa.large_binary()
        )
        cached_ids = self._remembered["ids"].filter(match_indices.is_valid())

        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        updated_cache = pa.concat_tables(
            [self._remembered, pa.table({"word": new_words, "ids": new_ids})]
        )
        if len(miss_indices) and updated_cache.nbytes <= REMEMBERED_BYTES:
            self._remembered = updated_cache.combine_chunks()
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)


class _JsonTokenizer(Tokenizer):
    suffix = ".json"

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = self._library.get_vocab_size()
        self._spelling = self._letter_spelling()
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._plain_word = re.compile(f" [{letters}]+" if letters else "(?!)")

    def library_ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def merge(self, pre_tokens: list[str]) -> Iterable[list[int]]:
        is_plain = self._plain_word.fullmatch
        tokenize = self._library.model.tokenize
        for word in pre_tokens:
            if is_plain(word):
                yield [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                yield self._library.encode_batch_fast([word], add_special_tokens=False)[
                    0
                ].ids

    def _letter_spelling(self) -> dict[int, str]:
        """Build a translation table from a leading space and Latin letters to their BPE symbols.

        Normalization and pre-tokenization take two thirds of the library's time. A plain word can
        skip both if it stays in one piece and maps character by character. If that does not hold
        for this tokenizer, the table is empty.
        """
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        char_map = {
            c: pieces[0] for c in _LATIN_LETTERS if len(pieces := pre_tokenize(c)) == 1
        }
        probe = " " + "".join(letter + "a" + letter for letter in char_map)
        table = str.maketrans(
            {**char_map, " ": "".join(pre_tokenize(" a")).removesuffix("a")}
        )
        added_tokens = self._library.get_added_tokens_decoder().values()
        has_added_words = any(
            token.content.replace(" ", "a").isalpha() for token in added_tokens
        )
        return (
            table
            if pre_tokenize(probe) == [probe.translate(table)] and not has_added_words
            else {}
        )

    def vocabulary(self) -> list[str]:
        decoder = self._library.decoder or tokenizers.decoders.ByteLevel()
        word_suffix = getattr(self._library.model, "end_of_word_suffix", None)
        strings = [decoder.decode([token]) for token in self._library.get_vocab()]
        if not word_suffix:
            return strings
        words = [
            string.removesuffix(word_suffix)
            for string in strings
            if string.endswith(word_suffix)
        ]
        return [
            *strings,
            *(space + word for word in words for space in ("", " ", "\n")),
        ]


class _SentencePieceTokenizer(Tokenizer):
    suffix = ".model"

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._inside_text = sentencepiece.SentencePieceProcessor(
            model_proto=content + _WITHOUT_DUMMY_PREFIX
        )
        self.size = self._library.get_piece_size()
        self.text_prefix = " " * self._library.normalize("a").startswith(_SPACE_MARKER)

    def library_ids(self, text: str) -> list[int]:
        return self._library.encode(text)

    def merge(self, pre_tokens: list[str]) -> Iterable[list[int]]:
        return self._inside_text.encode(pre_tokens, num_threads=1) if pre_tokens else []

    def vocabulary(self) -> list[str]:
        pieces = self._library.id_to_piece(list(range(self.size)))
        return [piece.replace(_SPACE_MARKER, " ") for piece in pieces]


def open_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    ``folder`` defaults to ``$TOKENIZER_DIR``. Only the machine that submits the job needs the file.
    """
    path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    tokenizer = _load_tokenizer(path.suffix, path.read_bytes())
    if not _respects_pre_tokens(tokenizer):
        raise ValueError(f"the tokens of {name} depend on more than one word at a time")
    return tokenizer


@lru_cache(maxsize=4)
def _load_tokenizer(suffix: str, content: bytes) -> Tokenizer:
    classes = {cls.suffix: cls for cls in (_JsonTokenizer, _SentencePieceTokenizer)}
    if suffix not in classes:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(classes)}, not in {suffix!r}"
        )
    return classes[suffix](content)


@lru_cache(maxsize=4)
def _respects_pre_tokens(tokenizer: Tokenizer) -> bool:
    def encode_by_pre_token(text: str) -> list[int]:
        pre_tokens, _ = tokenizer.pre_tokens(pa.array([text]))
        return [
            token for ids in tokenizer.merge(pre_tokens.to_pylist()) for token in ids
        ]

    crosses_boundary = any(map(_CROSS_BOUNDARY_PATTERN.search, tokenizer.vocabulary()))
    return not crosses_boundary and all(
        encode_by_pre_token(t) == tokenizer.library_ids(t) for t in _PROBE_TEXTS
    )


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based value offsets and the data bytes of a large string or binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
